"""List prices used for cache savings and what-if cost estimates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, when

from meterline.functions.labels import HAIKU

TOKENS_PER_PRICE_UNIT = 1_000_000


@dataclass(frozen=True)
class PriceList:
    """Prices in USD per million tokens. The `standard` rates apply to every model other than Haiku."""

    haiku_input: float = 0.80
    haiku_cached_input: float = 0.08
    haiku_output: float = 4.00
    standard_input: float = 3.00
    standard_cached_input: float = 0.30

    def cache_savings(self, model: Column, cached_tokens: Column) -> Column:
        """Compute the savings on tokens served from the prompt cache, relative to the uncached input price."""
        discount = when(
            model == HAIKU, self.haiku_input - self.haiku_cached_input
        ).otherwise(self.standard_input - self.standard_cached_input)
        return greatest(cached_tokens, lit(0)) * discount / TOKENS_PER_PRICE_UNIT

    def haiku_spend(self, prompt_tokens: Column, completion_tokens: Column) -> Column:
        """Compute the cost of the tokens at uncached Haiku prices."""
        return (
            prompt_tokens * self.haiku_input + completion_tokens * self.haiku_output
        ) / TOKENS_PER_PRICE_UNIT


LIST_PRICES = PriceList()
