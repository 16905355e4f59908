"""Is the default model good enough?  Backtests, comparisons with outside scores, and tuning.

All jobs fit the weighted logistic regression of the default-prediction run
on part of the loan book and judge it on loans it never saw.  Categories are
indexed from the counts of the training part alone.  Those counts are taken
once, per part of the book, and added up for each model.  The regression
standardises its inputs itself, so scaling them first would change nothing,
and no statistics of other loans reach a model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.columns import issue_year
from lendkit.operators.cleaning import TEXT_FILL
from lendkit.operators.evaluation import confusion_counts, exact_auc, with_ratios
from lendkit.operators.features import fit_features, fold_assignment
from lendkit.operators.models import fit_classifier, score_with_all
from lendkit.plans.modeling import fit_concurrently, fits_at_once, model_loans, prepare
from lendkit.schema import CATEGORICAL_COLUMNS
from lendkit.session import new_output_dir
from lendkit.sources.sinks import sink_table, sink_training_rows
from lendkit.sources.tables import read_scorecards

SCORES = "loan_id bigint, is_default int, part int, score double, prediction int"


class LoanParts:
    """The distinct loans, stored by the integer column ``part``, with each part's counts.

    Parts are few: years or folds.  Loans whose ``part`` is null are left out.
    """

    def __init__(self, loans: DataFrame, part, path: str) -> None:
        sink_training_rows(loans.withColumn("part", part).where("part is not null"), path, ["part"])
        schema = T.StructType([*loans.schema.fields, T.StructField("part", T.IntegerType())])
        self.loans = loans.sparkSession.read.schema(schema).parquet(path)
        columns = [*CATEGORICAL_COLUMNS, "is_default"]
        values = F.array(*[F.struct(F.lit(c).alias("name"), F.coalesce(F.col(c).cast("string"), F.lit(TEXT_FILL)).alias("value")) for c in columns])
        counts = self.loans.select("part", F.inline(values)).groupBy("part", "name", "value").count()
        self.counts: dict[int, dict[str, Counter]] = {}
        for r in counts.collect():
            self.counts.setdefault(r["part"], {}).setdefault(r["name"], Counter())[r["value"]] = r["count"]

    def scores(self, part: int, trained_on: Callable[[int], bool]) -> DataFrame | None:
        """Scores of one part's loans by a model of the parts that ``trained_on`` accepts.

        None when those loans lack defaults or non-defaults.
        """
        chosen = [p for p in self.counts if trained_on(p)]
        seen = {c: sum((self.counts[p][c] for p in chosen), Counter()) for c in [*CATEGORICAL_COLUMNS, "is_default"]}
        if len(seen["is_default"]) < 2:
            return None
        labels = {c: sorted(seen[c], key=lambda value: (-seen[c][value], value)) for c in CATEGORICAL_COLUMNS}
        train = self.loans.where(F.col("part").isin(chosen))
        features = fit_features(train, labels, scale=False)
        model = fit_classifier("logistic", features.transform(train), features="raw_features")
        test = features.transform(self.loans.where(F.col("part") == part))
        return score_with_all([({"part": part}, model)], test)

    def all_scores(self, parts: Iterable[int], trained_on: Callable[[int, int], bool], path: str) -> DataFrame:
        """Stored scores of several parts; ``trained_on(part, other)`` says which others a part's model learns from."""
        found = fit_concurrently(lambda part: self.scores(part, lambda other: trained_on(part, other)), parts)
        tables = [t.select("loan_id", "is_default", "part", "score", "prediction") for t in found if t is not None]
        spark = self.loans.sparkSession
        sink_table(reduce(DataFrame.unionByName, tables, spark.createDataFrame([], SCORES)), path)
        return spark.read.parquet(path)


def out_of_time_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How the default model would have done in each year, trained on all loans issued before.

    One row per year of issue but the first: ``test_year, train_loans,
    test_loans, defaults, precision, recall, auc``.  The last three are null
    where the earlier loans lack defaults or non-defaults.  Loans without a
    real issue date take no part.
    """
    run_dir = output_dir or new_output_dir(spark, "out_of_time_backtest")
    years = LoanParts(model_loans(spark, data_dir), issue_year("issue_date"), f"{run_dir}/loans")
    order = sorted(years.counts)
    scored = years.all_scores(order[1:], lambda year, other: other < year, f"{run_dir}/scores")
    sizes = {year: years.counts[year]["is_default"] for year in order}
    rows = [(y, sum(sizes[x].total() for x in order[:i]), sizes[y].total(), sizes[y]["1"]) for i, y in enumerate(order) if i]
    report = spark.createDataFrame(rows, "test_year int, train_loans bigint, test_loans bigint, defaults bigint")
    ratios = with_ratios(confusion_counts(scored, ["part"], "is_default", "prediction")).select("part", "precision", "recall")
    areas = exact_auc(scored, ["part"], "is_default", "score").select("part", "auc")
    judged = ratios.join(areas, "part").withColumnRenamed("part", "test_year")
    return report.join(judged, "test_year", "left").select(*report.columns, "precision", "recall", "auc")


def out_of_fold_scores(spark: SparkSession, data_dir: str, run_dir: str, folds: int = 3) -> DataFrame:
    """A default probability for every loan, from a model fitted on the other folds only.

    Returns ``loan_id, is_default, part, score, prediction``, where ``part``
    is the loan's fold.
    """
    parts = LoanParts(model_loans(spark, data_dir), fold_assignment(folds=folds), f"{run_dir}/loans")
    return parts.all_scores(sorted(parts.counts), lambda fold, other: other != fold, f"{run_dir}/scores")


def model_against_scorecards(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each outside scorecard and the own default model, compared on the loans that scorecard has scored.

    A loan's outside score is its latest one that is a number (ties: larger
    ``score_id``).  Returns ``scorecard, loans, defaults, scorecard_auc,
    model_auc``; areas are null unless the loans hold both outcomes.
    """
    own = out_of_fold_scores(spark, data_dir, output_dir or new_output_dir(spark, "model_against_scorecards"))
    usable = read_scorecards(spark, data_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))
    latest = usable.groupBy("scorecard", "loan_id").agg(F.max_by("score", F.struct("scored_at", "score_id")).alias("outside"))
    both = latest.join(own.select("loan_id", "is_default", "score"), "loan_id")
    sides = F.array(F.struct(F.lit("scorecard").alias("side"), F.col("outside").alias("value")), F.struct(F.lit("model").alias("side"), F.col("score").alias("value")))
    areas = exact_auc(both.select("scorecard", "is_default", F.inline(sides)), ["scorecard", "side"], "is_default", "value")
    outside = F.col("side") == "scorecard"
    return areas.groupBy("scorecard").agg(
        F.max(F.when(outside, F.col("positives") + F.col("negatives"))).alias("loans"),
        F.max(F.when(outside, F.col("positives"))).alias("defaults"),
        F.max(F.when(outside, F.col("auc"))).alias("scorecard_auc"),
        F.max(F.when(~outside, F.col("auc"))).alias("model_auc"),
    )


def tune_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strengths: tuple[float, ...] = (0.001, 0.01, 0.1),
    mixings: tuple[float, ...] = (0.0, 0.8),
    folds: int = 3,
) -> DataFrame:
    """Choose the logistic model's regularisation by cross-validation; confirm it on held-out loans.

    Features are prepared once.  The training side is cut into folds by loan
    number, and every setting is fitted on all folds but one and judged on
    that one.  Returns a row per setting: ``regularisation, mixing, cv_auc``
    (mean over the folds), ``chosen`` (the largest ``cv_auc``; ties take the
    weaker regularisation, then the smaller mixing) and ``test_auc``, the
    chosen setting's area on the test side after a fit on all training loans.
    """
    run_dir = output_dir or new_output_dir(spark, "tune_default_model")
    _, prepared = prepare(spark, data_dir, run_dir, scale=False)
    train = prepared.where("split = 'train'").withColumn("fold", fold_assignment(folds=folds))
    held = train.groupBy("fold").agg(F.count_if(F.col("is_default") == 1), F.count_if(F.col("is_default") != 1)).collect()
    fitted_folds = [r[0] for r in held if all(sum(other[i] for other in held if other[0] != r[0]) for i in (1, 2))]
    settings = sorted((s, m) for s in strengths for m in mixings)

    def fit(spec):
        loans, (strength, mixing) = spec
        return fit_classifier("logistic", loans, features="raw_features", regParam=strength, elasticNetParam=mixing)

    scored = [spark.createDataFrame([], "is_default int, setting int, score double, prediction int, fold int")]
    for fold in fitted_folds:
        others = train.where(F.col("fold") != fold)
        models = fit_concurrently(fit, [(others, setting) for setting in settings], fits_at_once(others))
        named = [({"setting": i}, model) for i, model in enumerate(models)]
        scored.append(score_with_all(named, train.where(F.col("fold") == fold), ("is_default",)).withColumn("fold", F.lit(fold)))
    areas = exact_auc(reduce(DataFrame.unionByName, scored), ["fold", "setting"], "is_default", "score")
    means = {r["setting"]: r["auc"] for r in areas.groupBy("setting").agg(F.avg("auc").alias("auc")).collect()}
    best = max(range(len(settings)), key=lambda i: (-1.0 if means.get(i) is None else means[i], -i))
    test_auc = None
    if means.get(best) is not None:
        final = score_with_all([({}, fit((train, settings[best])))], prepared.where("split = 'test'"))
        test_auc = next(iter(exact_auc(final, [], "is_default", "score").collect()), {"auc": None})["auc"]
    rows = [(*setting, means.get(i), i == best, test_auc if i == best else None) for i, setting in enumerate(settings)]
    return spark.createDataFrame(rows, "regularisation double, mixing double, cv_auc double, chosen boolean, test_auc double")
