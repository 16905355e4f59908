"""Feature preparation for the default models.

The feature vector of a loan holds, in order: ``total_loan``,
``year_of_loan``, ``interest``, ``monthly_payment``, the frequency index of
``class`` and of ``sub_class``, the one-hot ``work_type``, tenure years,
the one-hot ``employer_type`` and ``industry``, the issue month index, then
``house_exist`` .. ``policy_code`` and ``f0`` .. ``f5`` as plain numbers.

Tenure and issue month are parsed *before* missing values are filled, so a
missing tenure counts as 0 years and a missing date as the first period;
anything still missing afterwards becomes -1.  Categories are indexed by
frequency (0 for the commonest value, ties by value in code-point order),
with a missing category as the text ``-1``.

Fitting is distributed: category counts are one aggregation, the scaler's
moments are one tree aggregation of the vectors.  The category lists (a
few dozen values per column) are the only thing brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.columns import month_index, tenure_years
from lendkit.operators.cleaning import TEXT_FILL, fill_missing
from lendkit.schema import CATEGORICAL_COLUMNS, LOAN_SCHEMA, ONE_HOT_COLUMNS

# Plain numeric inputs that follow the issue month, in vector order.
TRAILING_NUMERIC = [
    "house_exist", "house_loan_status", "censor_status", "marriage", "offsprings", "use", "post_code",
    "region", "debt_loan_ratio", "del_in_18month", "scoring_low", "scoring_high", "pub_dero_bankrup",
    "early_return", "early_return_amount", "early_return_amount_3mon", "recircle_b", "recircle_u",
    "initial_list_status", "title", "policy_code", "f0", "f1", "f2", "f3", "f4", "f5",
]

LEADING_NUMERIC = ["total_loan", "year_of_loan", "interest", "monthly_payment"]

# Loan columns the feature vector is built from.
FEATURE_SOURCE_COLUMNS = LEADING_NUMERIC + CATEGORICAL_COLUMNS + ["work_year", "issue_date"] + TRAILING_NUMERIC


def _idx(c: str) -> str:
    return f"{c}_index"


def _vec(c: str) -> str:
    return f"{c}_onehot"


def assembler_inputs() -> list[str]:
    """Names of the assembled inputs, in vector order (38 inputs)."""
    return (
        LEADING_NUMERIC
        + [_idx("class"), _idx("sub_class"), _vec("work_type"), "tenure", _vec("employer_type"), _vec("industry"), "issue_month"]
        + TRAILING_NUMERIC
    )


#: Stands for empty text inside Spark ML, whose attribute names cannot be empty.
EMPTY_TEXT = "\u0000"


def category_index_table(loans: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``column_name, value, count, index`` for every value of each column.

    A null becomes the text ``-1``.  Index 0 is the most frequent value of
    its column; equal counts are ordered by value in code-point order.  One
    aggregation counts all columns at once; the ranking window runs per
    column over the distinct values only.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(TEXT_FILL)).alias("value")) for c in columns])
    counts = (
        loans.select(F.explode(pairs).alias("p"))
        .groupBy("p.column_name", "p.value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def category_labels(index_table: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> dict[str, list[str]]:
    """Per column, its values in index order (brought to the driver; one entry per category)."""
    rows = index_table.select("column_name", "value", "index").collect()
    out: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        out[r["column_name"]].append((r["index"], r["value"]))
    return {c: [v for _, v in sorted(vals)] for c, vals in out.items()}


def derive_model_inputs(loans: DataFrame) -> DataFrame:
    """Parse tenure and issue month, then fill every remaining gap.

    Keeps ``loan_id``, ``is_default`` and the struct ``delivered`` (when
    present) next to the inputs.
    """
    keep = [c for c in ("loan_id", "is_default", "delivered") if c in loans.columns]
    issue_type = loans.schema["issue_date"].dataType
    derived = loans.select(
        *keep,
        *[F.col(c).cast(LOAN_SCHEMA[c].dataType) for c in LEADING_NUMERIC],
        *[F.col(c).cast("string") for c in CATEGORICAL_COLUMNS],
        tenure_years("work_year").alias("tenure"),
        month_index("issue_date", issue_type).alias("issue_month"),
        *[F.col(c).cast(LOAN_SCHEMA[c].dataType) for c in TRAILING_NUMERIC],
    )
    filled = fill_missing(derived)
    return filled.withColumns({c: F.when(F.col(c) == "", EMPTY_TEXT).otherwise(F.col(c)) for c in CATEGORICAL_COLUMNS})


@dataclass
class FeatureModel:
    """Fitted feature preparation: category labels plus the Spark ML stages."""

    labels: dict[str, list[str]]
    pipeline: PipelineModel

    def transform(self, loans: DataFrame) -> DataFrame:
        """Model inputs of the loans plus ``raw_features`` and standardised ``scaled``."""
        return self.pipeline.transform(derive_model_inputs(loans))

    @property
    def width(self) -> int:
        """Length of the feature vector."""
        return 35 + sum(len(self.labels[c]) for c in ONE_HOT_COLUMNS)


def _indexers(labels: dict[str, list[str]]) -> list[StringIndexerModel]:
    """One fitted indexer per categorical column, from its labels in index order."""
    return [
        StringIndexerModel.from_labels([v or EMPTY_TEXT for v in labels[c]], inputCol=c, outputCol=_idx(c), handleInvalid="keep")
        for c in CATEGORICAL_COLUMNS
    ]


def fit_features(
    loans: DataFrame, labels: dict[str, list[str]] | None = None, with_mean: bool = True, scale: bool = True
) -> FeatureModel:
    """Fit category indexes and the standardiser on ``loans``.

    ``with_mean=False`` scales without centring, which keeps the one-hot
    blocks sparse for very wide category sets.  ``scale=False`` stops after
    assembling the unscaled vector (no pass over the data for moments).

    ``labels`` gives each column's values in index order, where they are
    known already; else they are counted in ``loans``.  Unseen categories at transform time get the
    index after the last known one and an all-zero one-hot block, so
    scoring new loans never fails and the vector length never changes.
    """
    labels = labels or category_labels(category_index_table(loans.select(*CATEGORICAL_COLUMNS)))
    indexers = _indexers(labels)
    # With an "unknown" slot appended by the indexer, dropping the last
    # one-hot slot drops exactly that unknown slot: one slot per known value.
    encoder = OneHotEncoder(
        inputCols=[_idx(c) for c in ONE_HOT_COLUMNS], outputCols=[_vec(c) for c in ONE_HOT_COLUMNS], dropLast=True
    )
    assembler = VectorAssembler(inputCols=assembler_inputs(), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="scaled", withMean=with_mean, withStd=True)
    prepared = PipelineModel(stages=indexers).transform(derive_model_inputs(loans))
    enc_model = encoder.fit(prepared)
    if not scale:
        return FeatureModel(labels, PipelineModel(stages=[*indexers, enc_model, assembler]))
    assembled = assembler.transform(enc_model.transform(prepared))
    scaler_model = scaler.fit(assembled)
    return FeatureModel(labels, PipelineModel(stages=[*indexers, enc_model, assembler, scaler_model]))


def feature_moments(model: FeatureModel, loans: DataFrame) -> DataFrame:
    """``slot, mean, stddev`` of every unscaled feature slot, in one tree aggregation.

    ``stddev`` is the sample deviation; it is null for a single loan and 0
    for a constant slot.
    """
    stages = [st for st in model.pipeline.stages if not isinstance(st, StandardScalerModel)]
    assembled = PipelineModel(stages=stages).transform(derive_model_inputs(loans))
    summary = assembled.select(
        Summarizer.metrics("mean", "std", "count").summary(F.col("raw_features")).alias("s")
    )
    rows = summary.select(
        F.posexplode(F.arrays_zip(vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("std"))).alias("slot", "m"),
        F.col("s.count").alias("n"),
    )
    return rows.select(
        F.col("slot").cast("int").alias("slot"),
        F.col("m.mean").alias("mean"),
        F.when(F.col("n") > 1, F.col("m.std")).alias("stddev"),
    )


def split_assignment(loan_id: str = "loan_id", seed: int = 20070701, train_percent: int = 80):
    """Column naming a loan's side of the split: ``train`` or ``test``.

    It depends only on the loan number and a fixed seed (a 64-bit hash), so
    reruns and any repartitioning give the same sides, and it never looks
    at the label.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(loan_id)), F.lit(100))
    return F.when(bucket < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def fold_assignment(loan_id: str = "loan_id", folds: int = 3, seed: int = 20191231):
    """Column numbering a loan's fold from 0, by its loan number and a fixed seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(loan_id)), F.lit(folds)).cast("int")


def scaled_array(col: str = "scaled") -> F.Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col)).cast(T.ArrayType(T.DoubleType()))


def slot_names(model: FeatureModel) -> list[str]:
    """Human-readable name of every feature slot, in vector order.

    One-hot slots are named ``column=value``.
    """
    names: list[str] = []
    for name in assembler_inputs():
        source = name[: -len("_onehot")] if name.endswith("_onehot") else None
        if source in ONE_HOT_COLUMNS:
            names.extend(f"{source}={v}" for v in model.labels[source])
        else:
            names.append(name[: -len("_index")] if name.endswith("_index") else name)
    return names


def input_slots(model: FeatureModel) -> list[tuple[str, int, int]]:
    """Per loan column that the vector is built from, in vector order: its name, first slot and number of slots."""
    derived = {"tenure": "work_year", "issue_month": "issue_date"}
    found, start = [], 0
    for name in assembler_inputs():
        column = derived.get(name, name.removesuffix("_index").removesuffix("_onehot"))
        width = len(model.labels[column]) if name.endswith("_onehot") else 1
        found.append((column, start, width))
        start += width
    return found
