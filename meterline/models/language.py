"""Language model calls from Spark tasks, with failures isolated to individual rows."""

import json
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import udf

from meterline.scratch import materialize

# Takes a system prompt and a user prompt, and returns the response text.
LanguageModel = Callable[[str, str], str]


class RetryPolicy(NamedTuple):
    """Exponential backoff: up to `attempts` calls, with a delay that starts at `pause_seconds` and doubles per retry."""

    attempts: int = 3
    pause_seconds: float = 1.0


def with_replies(
    df: DataFrame,
    system_prompt: str,
    prompt: Column,
    model: LanguageModel,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Call the model with each row's prompt and add its `answer`, or the last `error` if all attempts fail.

    An empty response counts as a failure. Rows are repartitioned across all cores and the results are materialized,
    so completed calls are repeated only if a task is lost.
    """
    backoff_delays = [
        0,
        *[
            retry_policy.pause_seconds * 2**retry
            for retry in range(retry_policy.attempts - 1)
        ],
    ]

    def call_with_retries(prompt_text: str) -> tuple[str | None, str | None]:
        for delay in backoff_delays:
            time.sleep(delay)
            try:
                if answer := model(system_prompt, prompt_text):
                    return answer, None
                error = "The reply was empty."
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return None, error

    reply_udf = udf(
        call_with_retries, "answer string, error string", useArrow=False
    ).asNondeterministic()
    repartitioned_df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return materialize(
        repartitioned_df.withColumn("_reply", reply_udf(prompt)).select(
            *df.columns, "_reply.*"
        )
    )


@dataclass(frozen=True)
class ChatEndpoint:
    """A `LanguageModel` backed by a chat completions endpoint, such as the proxy whose logs are being analysed."""

    url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60

    def __call__(self, system_prompt: str, prompt: str) -> str:
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": prompt},
        ]
        body = json.dumps({"model": self.model, "messages": messages}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
