"""Cost breakdown queries over the spend logs."""

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics import cost
from meterline.queries.inputs import REQUESTS_CTE, read_requests


def cost_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by user and model, with user subtotals."""
    return cost.cost_treemap(read_requests(spark, data_dir))


COST_TREEMAP_SQL = f"""{REQUESTS_CTE}, leaves AS (
    SELECT user_alias, model, sum(spend) AS amount FROM requests GROUP BY ALL HAVING amount > 0
)
SELECT user_alias, model, 'model' AS level, amount AS spend, amount AS colour_value FROM leaves
UNION ALL
SELECT user_alias, '(all)', 'user', sum(amount), sum(amount * amount) / sum(amount) FROM leaves GROUP BY 1"""


def spend_box_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of request cost for each model."""
    return cost.spend_box_by_model(read_requests(spark, data_dir))


_WITH_BOXES = f"""{REQUESTS_CTE}, boxes AS (
    SELECT
        model, quantile_cont(spend, 0.25) AS q1, quantile_cont(spend, 0.5) AS median,
        quantile_cont(spend, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit
    FROM requests WHERE spend > 0 GROUP BY model
), paid AS (
    SELECT *, spend BETWEEN lower_limit AND upper_limit AS inside
    FROM requests JOIN boxes USING (model) WHERE spend > 0
)"""
SPEND_BOX_BY_MODEL_SQL = f"""{_WITH_BOXES}
SELECT
    model, count(*) AS requests, q1, median, q3,
    min(spend) FILTER (inside) AS lower_fence, max(spend) FILTER (inside) AS upper_fence,
    count(*) FILTER (NOT inside) AS outliers, max(spend) AS max_spend
FROM paid GROUP BY ALL"""


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid requests whose cost falls outside their model's 1.5 * IQR box-plot limits."""
    return cost.spend_outliers(read_requests(spark, data_dir))


SPEND_OUTLIERS_SQL = f"""{_WITH_BOXES}
SELECT request_id, date, user_alias, model, spend, lower_limit, upper_limit FROM paid WHERE NOT inside"""


def monthly_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend for January, February and March."""
    return cost.monthly_burn(read_requests(spark, data_dir))


MONTHLY_BURN_SQL = f"""{REQUESTS_CTE}
SELECT months.month, month_no, coalesce(sum(spend), 0) AS spend
FROM (VALUES ('January', 1), ('February', 2), ('March', 3)) months(month, month_no)
LEFT JOIN requests ON month(date) = month_no GROUP BY ALL"""


def what_if_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from running every request at the cheapest model's price."""
    return cost.what_if_cheapest(read_requests(spark, data_dir))


WHAT_IF_CHEAPEST_SQL = f"""{REQUESTS_CTE}
SELECT
    coalesce(sum(spend), 0) AS actual_spend, coalesce(sum(spend_haiku), 0) AS haiku_spend,
    actual_spend - haiku_spend AS savings,
    CASE WHEN actual_spend > 0 THEN 100 * savings / actual_spend ELSE 0 END AS savings_pct,
    savings / 2 AS half_migration_savings
FROM requests WHERE model <> 'Claude Haiku'"""


def model_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by output tokens per dollar, with cost, latency and failure rate."""
    return cost.model_value(read_requests(spark, data_dir))


MODEL_VALUE_SQL = f"""{REQUESTS_CTE}
SELECT model, (row_number() OVER (ORDER BY output_per_dollar DESC, model))::INT AS rank, * EXCLUDE (model)
FROM (
    SELECT
        model, count(*) AS requests, sum(spend) AS spend, avg(spend) AS cost_per_req,
        sum(completion_tokens) / greatest(sum(spend), 1e-9) AS output_per_dollar,
        avg(latency) AS avg_latency, 100 * avg((status = 'failure')::INT) AS failure_rate
    FROM requests GROUP BY model)"""


def team_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and usage by team."""
    return cost.team_spend(read_requests(spark, data_dir))


TEAM_SPEND_SQL = f"""{REQUESTS_CTE}
SELECT
    team, sum(spend) AS spend, count(*) AS requests, count(DISTINCT user_alias) AS users,
    sum(total_tokens)::BIGINT AS total_tokens,
    100 * sum(spend) / nullif(sum(sum(spend)) OVER (), 0) AS share_pct,
    first(model ORDER BY model_spend DESC, model) AS top_model
FROM (SELECT *, sum(spend) OVER (PARTITION BY team, model) AS model_spend FROM requests) GROUP BY team"""
