"""Encoding of the nineteen model inputs into one feature vector.

Statistics are fitted on the train split only: numeric inputs are centred by
the train mean and divided by the train population deviation (1 for a
constant column), and text inputs are one-hot encoded over the train
categories, an unseen or null value encoding as all zeros.  The fitted
constants live in the saved pipeline (a ``SQLTransformer`` holding them as
literals), so scoring anywhere reuses exactly the training encoding.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.schema import NUMERIC_INPUTS, TEXT_INPUTS

SCALED_SUFFIX = "__scaled"
INDEX_SUFFIX = "__index"
ONEHOT_SUFFIX = "__onehot"


def fit_standardizer(train: DataFrame, cols: list[str] = NUMERIC_INPUTS) -> list[dict]:
    """Mean, population deviation and non-null count of each column, in one pass.

    Returns one small dict per column (model parameters, not data).
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}"), F.count(x).alias(f"n_{c}")]
    row = train.agg(*aggs).first()
    stats = []
    for i, c in enumerate(cols):
        sd = row[f"s_{c}"]
        scale = 1.0 if sd is None or sd == 0 else float(sd)
        stats.append({"column_name": c, "position": i, "mean": row[f"m_{c}"], "scale": scale, "rows_used": row[f"n_{c}"]})
    return stats


def standardizer_table(spark: SparkSession, stats: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(s["column_name"], s["position"], s["mean"], s["scale"], s["rows_used"]) for s in stats],
        "column_name string, position int, mean double, scale double, rows_used bigint",
    )


def _scaled_sql(stats: list[dict], impute: bool) -> str:
    parts = []
    for s in stats:
        c = s["column_name"]
        mean = 0.0 if s["mean"] is None else s["mean"]
        expr = f"(CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({s['scale']!r})"
        if impute:
            expr = f"coalesce({expr}, 0.0D)"
        parts.append(f"{expr} AS `{c}{SCALED_SUFFIX}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_encoder(train: DataFrame, numeric: list[str] = NUMERIC_INPUTS, text: list[str] = TEXT_INPUTS, impute: bool = True):
    """Fit the encoding on train rows; returns (PipelineModel producing ``features``, scaler stats)."""
    stats = fit_standardizer(train, numeric)
    scaler = SQLTransformer(statement=_scaled_sql(stats, impute))
    indexer = StringIndexer(
        inputCols=text,
        outputCols=[c + INDEX_SUFFIX for c in text],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(train.select(*text))
    onehot = OneHotEncoder(
        inputCols=[c + INDEX_SUFFIX for c in text],
        outputCols=[c + ONEHOT_SUFFIX for c in text],
        dropLast=True,
    ).fit(indexer.transform(train.select(*text)))
    assembler = VectorAssembler(
        inputCols=[c + SCALED_SUFFIX for c in numeric] + [c + ONEHOT_SUFFIX for c in text],
        outputCol="features",
    )
    return PipelineModel(stages=[scaler, indexer, onehot, assembler]), stats


def slot_names(encoder: PipelineModel, numeric: list[str] = NUMERIC_INPUTS, text: list[str] = TEXT_INPUTS) -> list[tuple]:
    """(slot_name, source_column, kind) for every slot of the encoded vector, in order."""
    indexer = encoder.stages[1]
    slots = [(c, c, "numeric") for c in numeric]
    for c, labels in zip(text, indexer.labelsArray):
        slots += [(f"{c}={v}", c, "onehot") for v in labels]
    return slots


def layout_table(spark: SparkSession, encoder: PipelineModel) -> DataFrame:
    rows = [(i, n, s, k) for i, (n, s, k) in enumerate(slot_names(encoder))]
    return spark.createDataFrame(rows, "slot_index int, slot_name string, source_column string, kind string")


def vocabulary_table(spark: SparkSession, encoder: PipelineModel, text: list[str] = TEXT_INPUTS) -> DataFrame:
    indexer = encoder.stages[1]
    rows = [(c, v, i) for c, labels in zip(text, indexer.labelsArray) for i, v in enumerate(labels)]
    return spark.createDataFrame(rows, "column_name string, category string, slot int")
