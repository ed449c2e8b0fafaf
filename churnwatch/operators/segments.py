"""Where churn strikes and where the models fail: survival by contract, and error by customer segment."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions import round_half_up
from churnwatch.operators.evaluate import EPS
from churnwatch.operators.monitor import distinct_log
from churnwatch.schema import TEXT_INPUTS


def survival_curves(customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long customers stay, per contract type.

    A customer who left did so after ``tenure_months``; all others have stayed
    at least that long.  Contract types are taken without outer white space and
    in lower case; a null one is a group of its own.  Customers without a tenure
    don't count.  ``std_error`` is Greenwood's, and null once nobody survives.
    Customers are counted per month first, so the running sums see a few hundred rows.
    """
    contract = F.lower(F.regexp_replace("contract_type", r"^\s+|\s+$", ""))
    months = (
        customers.dropDuplicates(["customer_id"])
        .where("tenure_months IS NOT NULL")
        .groupBy(contract.alias("contract_type"), "tenure_months")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == "Yes").alias("churned"))
    )
    by_tenure = Window.partitionBy("contract_type").orderBy("tenure_months")
    longest_first = Window.partitionBy("contract_type").orderBy(F.desc("tenure_months"))
    n, left = F.col("at_risk"), F.col("churned")
    survival = F.when(F.max(left == n).over(by_tenure), 0.0).otherwise(F.exp(F.sum(F.when(left < n, F.log1p(-left / n))).over(by_tenure)))
    variance = F.sum(F.when(left < n, left / (n * (n - left)))).over(by_tenure)
    return (
        months.withColumn("at_risk", F.sum("customers").over(longest_first))
        .select("contract_type", "tenure_months", "at_risk", "churned", survival.alias("survival"), variance.alias("variance"))
        .withColumn("std_error", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("variance")))
        .drop("variance")
    )


def weak_segments(log: DataFrame, columns: list[str] = TEXT_INPUTS, depth: int = 3) -> DataFrame:
    """Error and log loss of each model in every segment of up to ``depth`` conditions, worst first.

    ``excess_loss`` is the loss a segment adds beyond an average group of its
    size.  Rows are first summed per combination of all the columns' values;
    only these few cells are then copied into the segments that hold them.
    """
    columns = sorted(columns)
    y = F.col("churn_label")
    p = F.least(F.greatest("churn_probability", F.lit(EPS)), F.lit(1 - EPS))
    sums = [F.sum(c).alias(c) for c in ("rows", "errors", "loss")]
    cells = (
        distinct_log(log.where("churn_label IS NOT NULL"))
        .groupBy("model_id", *columns)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col("prediction").eqNullSafe(y)).alias("errors"),
            F.sum(-(y * F.ln(p) + (1 - y) * F.ln(1 - p))).alias("loss"),
        )
    )
    condition = {c: F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit("(none)"))) for c in columns}
    chosen = [F.concat_ws(" & ", *map(condition.get, some)) for k in range(1, depth + 1) for some in combinations(columns, k)]
    segments = cells.select("model_id", F.explode(F.array(*chosen)).alias("segment"), "rows", "errors", "loss").groupBy("model_id", "segment").agg(*sums)
    average = cells.groupBy("model_id").agg((F.sum("loss") / F.sum("rows")).alias("average"))
    return (
        segments.join(average, "model_id")
        .select(
            "model_id",
            "segment",
            "rows",
            (F.col("errors") / F.col("rows")).alias("error_rate"),
            (F.col("loss") / F.col("rows")).alias("log_loss"),
            round_half_up(F.col("loss") - F.col("rows") * F.col("average"), 6).alias("excess_loss"),
        )
        .orderBy("model_id", F.desc("excess_loss"), "segment")
    )


SURVIVAL_CURVES_SQL = r"""
WITH c AS (SELECT DISTINCT ON (customer_id) lower(regexp_replace(contract_type, '^\s+|\s+$', '', 'g')) AS contract_type,
                  tenure_months, churn = 'Yes' AS gone
           FROM customers WHERE tenure_months IS NOT NULL),
     m AS (SELECT contract_type, tenure_months, count(*) AS n, count(*) FILTER (WHERE gone) AS churned FROM c GROUP BY ALL),
     r AS (SELECT contract_type, tenure_months, churned,
                  CAST(sum(n) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC) AS BIGINT) AS at_risk FROM m),
     s AS (SELECT a.contract_type, a.tenure_months, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival,
                  sum(CASE WHEN b.churned < b.at_risk THEN b.churned / (b.at_risk * (b.at_risk - b.churned)) END) AS variance
           FROM r a JOIN r b ON a.contract_type = b.contract_type AND b.tenure_months <= a.tenure_months GROUP BY ALL)
SELECT contract_type, tenure_months, at_risk, churned, survival, CASE WHEN survival > 0 THEN survival * sqrt(variance) END AS std_error
FROM s
"""

WEAK_SEGMENTS_SQL = """
WITH l AS (SELECT DISTINCT ON (request_id) *, least(greatest(churn_probability, 1e-15), 1 - 1e-15) AS p
           FROM inference_log WHERE churn_label IS NOT NULL),
     scored AS (SELECT *, -(churn_label * ln(p) + (1 - churn_label) * ln(1 - p)) AS loss FROM l),
     average AS (SELECT model_id, avg(loss) AS average FROM scored GROUP BY model_id),
     chosen AS (SELECT range AS m FROM range(1, 128) WHERE bit_count(range) <= 3),
     s AS (SELECT model_id, loss, prediction <> churn_label AS wrong, concat_ws(' & ',
                  CASE WHEN m & 1 > 0 THEN 'contract_type=' || contract_type END,
                  CASE WHEN m & 2 > 0 THEN 'dependents=' || dependents END,
                  CASE WHEN m & 4 > 0 THEN 'internet_service=' || internet_service END,
                  CASE WHEN m & 8 > 0 THEN 'paperless_billing=' || paperless_billing END,
                  CASE WHEN m & 16 > 0 THEN 'partner=' || partner END,
                  CASE WHEN m & 32 > 0 THEN 'payment_method=' || payment_method END,
                  CASE WHEN m & 64 > 0 THEN 'phone_service=' || phone_service END) AS segment
           FROM scored, chosen)
SELECT model_id, segment, count(*) AS rows, avg(CAST(wrong AS INTEGER)) AS error_rate, avg(loss) AS log_loss,
       round(sum(loss) - count(*) * any_value(average), 6) AS excess_loss
FROM s JOIN average USING (model_id) GROUP BY model_id, segment
"""
