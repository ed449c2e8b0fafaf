"""Label tables, training sets and scoring inputs.

Labels drive the joins: features are looked up by ``customer_id`` with a
left join for training (every label row survives) and an inner join for
scoring (labels without a customer drop out).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions import hashed_uniform, price_ratio, round_half_up
from churnwatch.operators.features import customer_features
from churnwatch.schema import MODEL_INPUTS

LABEL_DATE = datetime(2025, 6, 1, tzinfo=timezone.utc)
SPLIT_WEIGHTS = (("train", 0.70), ("val", 0.15), ("test", 0.15))


def assign_splits(
    customers: DataFrame,
    key: str = "customer_id",
    seed: int = 42,
    weights=SPLIT_WEIGHTS,
    label_date: datetime = LABEL_DATE,
) -> DataFrame:
    """A label table: one row per customer, fixed label date, hashed split.

    The draw depends only on the key, so the split is reproducible and does
    not depend on partitioning; it is not stratified.
    """
    draw = hashed_uniform(seed, "split", key)
    df = customers.dropDuplicates([key]).select(key, "churn").withColumn("draw", draw)
    split = None
    upper = 0.0
    for name, w in weights[:-1]:
        upper += w
        cond = F.col("draw") < F.lit(upper)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    split = split.otherwise(weights[-1][0])
    return df.select(
        key,
        "churn",
        F.lit(label_date).cast("timestamp").alias("label_date"),
        split.alias("split"),
        "draw",
    )


def label_coverage(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Per split: labels, those with and without a customer row; plus unlabelled customers."""
    lab = labels.dropDuplicates(["customer_id"]).select("customer_id", "split")
    ids = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    per_split = (
        lab.join(ids, "customer_id", "left")
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("labels"),
            F.count_if(F.col("_known").isNotNull()).alias("with_features"),
            F.count_if(F.col("_known").isNull()).alias("without_features"),
        )
        .withColumn("unlabelled_customers", F.lit(0).cast("bigint"))
    )
    unlabelled = ids.join(lab, "customer_id", "left_anti").agg(
        F.lit(None).cast("string").alias("split"),
        F.lit(0).cast("bigint").alias("labels"),
        F.lit(0).cast("bigint").alias("with_features"),
        F.lit(0).cast("bigint").alias("without_features"),
        F.count(F.lit(1)).alias("unlabelled_customers"),
    )
    return per_split.unionByName(unlabelled)


def add_price_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_price_increase", price_ratio("monthly_charges", "tenure_months"))


def training_set(
    labels: DataFrame,
    customers: DataFrame,
    tickets: DataFrame,
    splits=("train", "val"),
) -> DataFrame:
    """Distinct label rows of ``splits`` with features looked up by a left join.

    A label whose customer is unknown keeps its row with null features.
    ``churn`` and ``split`` are copied as stored.
    """
    lab = labels.dropDuplicates(["customer_id"]).filter(F.col("split").isin(*splits))
    lab = lab.select("customer_id", "split", "churn")
    feats = customer_features(customers, tickets)
    joined = add_price_ratio(lab.join(feats, "customer_id", "left"))
    return joined.select("customer_id", "split", *MODEL_INPUTS, "churn")


def scoring_inputs(labels: DataFrame, customers: DataFrame, tickets: DataFrame, split: str = "test") -> DataFrame:
    """Customers of one split that have a customer row, with their 19 model inputs."""
    ids = labels.filter(F.col("split") == split).select("customer_id").distinct()
    feats = customer_features(customers, tickets)
    return add_price_ratio(feats.join(ids, "customer_id", "inner")).select("customer_id", *MODEL_INPUTS)


def labelled_inputs(labels: DataFrame, customers: DataFrame, tickets: DataFrame, split: str) -> DataFrame:
    """Scoring inputs of one split with a numeric label (1.0 when churn is exactly Yes)."""
    lab = (
        labels.filter(F.col("split") == split)
        .dropDuplicates(["customer_id"])
        .select("customer_id", F.when(F.col("churn") == "Yes", 1.0).otherwise(0.0).alias("label"))
    )
    feats = customer_features(customers, tickets)
    return add_price_ratio(feats.join(lab, "customer_id", "inner")).select("customer_id", *MODEL_INPUTS, "label")


def perturb_features(
    inputs: DataFrame,
    monthly_scale: float = 1.15,
    total_scale: float = 1.20,
    tenure_shift: int = 6,
    force_share: float = 0.70,
    force_to: str = "Month-to-month",
    seed: int = 42,
) -> DataFrame:
    """A what-if copy of scoring inputs: charges up, tenure longer, contracts forced.

    Each row is forced to ``force_to`` when its hashed draw is below
    ``force_share``; the price feature is recomputed from the new values.
    """
    draw = hashed_uniform(seed, "force", "customer_id")
    out = inputs.withColumns(
        {
            "monthly_charges": round_half_up(F.col("monthly_charges") * monthly_scale, 2),
            "total_charges": round_half_up(F.col("total_charges") * total_scale, 2),
            "tenure_months": F.col("tenure_months") + F.lit(tenure_shift),
            "contract_type": F.when(draw < F.lit(force_share), F.lit(force_to)).otherwise(F.col("contract_type")),
        }
    )
    return add_price_ratio(out).select(*inputs.columns)


ASSIGN_SPLITS_SQL = """
WITH c AS (SELECT DISTINCT ON (customer_id) customer_id, churn FROM customers),
d AS (SELECT customer_id, churn,
             CAST(('0x' || substr(md5('42:split:' || customer_id), 1, 8)) AS UBIGINT) / 4294967296.0 AS draw
      FROM c)
SELECT customer_id, churn, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS label_date,
       CASE WHEN draw < 0.70 THEN 'train' WHEN draw < 0.85 THEN 'val' ELSE 'test' END AS split, draw
FROM d
"""

LABEL_FEATURE_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT * FROM churn_labels),
c AS (SELECT DISTINCT customer_id FROM customers)
SELECT split, count(*) AS labels,
       count(c.customer_id) AS with_features,
       count(*) - count(c.customer_id) AS without_features,
       CAST(0 AS BIGINT) AS unlabelled_customers
FROM l LEFT JOIN c ON l.customer_id = c.customer_id GROUP BY split
UNION ALL
SELECT NULL, 0, 0, 0, count(*) FROM c WHERE customer_id NOT IN (SELECT customer_id FROM l)
"""

_INPUT_SELECT = """
       f.tenure_months, f.contract_type, f.monthly_charges, f.total_charges, f.payment_method,
       f.internet_service, f.phone_service, f.paperless_billing, f.partner, f.dependents,
       f.senior_citizen, f.num_optional_services, f.total_tickets, f.billing_tickets,
       f.technical_tickets, f.cancellation_tickets, f.high_priority_tickets, f.avg_resolution_hours,
       CASE WHEN f.tenure_months > 0 THEN f.monthly_charges / f.tenure_months ELSE 0.0 END
         AS avg_price_increase"""


def _features_cte() -> str:
    from churnwatch.operators.features import FEATURES_CTE_SQL

    return FEATURES_CTE_SQL


ASSEMBLE_TRAINING_SET_SQL = (
    "WITH "
    + _features_cte()
    + """,
l AS (SELECT DISTINCT * FROM churn_labels WHERE split IN ('train', 'val'))
SELECT l.customer_id, l.split,"""
    + _INPUT_SELECT
    + """, l.churn
FROM l LEFT JOIN f ON l.customer_id = f.customer_id
"""
)

ASSEMBLE_SCORING_INPUTS_SQL = (
    "WITH "
    + _features_cte()
    + """,
l AS (SELECT DISTINCT customer_id FROM churn_labels WHERE split = 'test')
SELECT f.customer_id,"""
    + _INPUT_SELECT
    + """
FROM f JOIN l ON l.customer_id = f.customer_id
"""
)

PERTURB_FEATURES_SQL = (
    "WITH "
    + _features_cte()
    + """,
l AS (SELECT DISTINCT customer_id FROM churn_labels WHERE split = 'test'),
p AS (
  SELECT f.customer_id, f.tenure_months + 6 AS tenure_months,
         CASE WHEN CAST(('0x' || substr(md5('42:force:' || f.customer_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.70
              THEN 'Month-to-month' ELSE f.contract_type END AS contract_type,
         round(f.monthly_charges * 1.15, 2) AS monthly_charges,
         round(f.total_charges * 1.20, 2) AS total_charges,
         f.payment_method, f.internet_service, f.phone_service, f.paperless_billing, f.partner,
         f.dependents, f.senior_citizen, f.num_optional_services, f.total_tickets, f.billing_tickets,
         f.technical_tickets, f.cancellation_tickets, f.high_priority_tickets, f.avg_resolution_hours
  FROM f JOIN l ON l.customer_id = f.customer_id)
SELECT p.*, CASE WHEN tenure_months > 0 THEN monthly_charges / tenure_months ELSE 0.0 END AS avg_price_increase
FROM p
"""
)
