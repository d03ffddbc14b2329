"""One forecast job on one delimited file, as the service's form runs it.

`train`, `apply_saved_model` and `train_and_apply` are the form's three
modes ('Modeling', 'Application', 'Both') for a single file given by path:
read it with Spark's CSV reader (every column as text, malformed records
dropped), pick the label and features by 1-based position, fit an MLlib
least-squares model (distributed normal equations), save or load it in
MLlib's format, and write headerless `label;prediction` lines with the
prediction rounded half up to three decimals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import parse_finite

ALGORITHMS = ("LinearRegressionType",)


@dataclass
class FitReport:
    coefficients: list[float]
    intercept: float
    n_rows: int
    mse: float
    r2: float | None

    def parameters_text(self) -> str:
        """'[c1,c2] b0', the form's rendering of a model."""
        return "[" + ",".join(_jtext(c) for c in self.coefficients) + "] " + _jtext(self.intercept)


def _jtext(v: float) -> str:
    r = repr(float(v))
    if "e" in r:
        m, e = r.split("e")
        m = m if "." in m else m + ".0"
        return f"{m}E{int(e)}"
    return r


def read_delimited(spark: SparkSession, path: str, has_header: bool = False, sep: str = ",") -> DataFrame:
    """All columns as text; records with the wrong field count are dropped.

    Column pruning is off, so that which records are dropped does not depend
    on the columns a later step reads.
    """
    df = (
        spark.read.option("header", has_header)
        .option("sep", sep)
        .option("mode", "DROPMALFORMED")
        .option("inferSchema", False)
        .option("columnPruning", False)
        .csv(path)
    )
    # Rename by position: empty, dotted or repeated header names never matter.
    return df.toDF(*[f"c{i + 1}" for i in range(len(df.columns))])


def select_positions(df: DataFrame, label: int | None, features: list[int], on_invalid: str = "drop", keep: tuple[int, ...] = ()) -> DataFrame:
    """`label` (double) and `features` (array<double>) by 1-based positions.

    Cells at the positions in `keep` stay as text columns c1, c2, ...

    on_invalid='drop' leaves out rows with a missing or non-numeric cell;
    'error' fails the job naming the first bad column.
    """
    width = len(df.columns)
    for p in ([label] if label is not None else []) + list(features) + list(keep):
        if not 1 <= p <= width:
            raise ValueError(f"position {p} is outside 1..{width}")
    if not features:
        raise ValueError("at least one feature position is needed")
    feats = F.array(*[parse_finite(F.col(f"c{p}")) for p in features])
    cols = [feats.alias("features")]
    if label is not None:
        cols.insert(0, parse_finite(F.col(f"c{label}")).alias("label"))
    out = df.select(*[f"c{p}" for p in keep], *cols)
    ok = F.forall("features", lambda x: x.isNotNull())
    if label is not None:
        ok = ok & F.col("label").isNotNull()
    if on_invalid == "error":
        # A filter predicate is always evaluated, unlike an unused column.
        return out.filter(
            F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("a label or feature cell is not a finite number")))
        )
    return out.filter(ok)


def _vectors(rows: DataFrame, k: int) -> DataFrame:
    cols = [F.col("features")[i].alias(f"x{i}") for i in range(k)]
    flat = rows.select(*[c for c in rows.columns if c != "features"], *cols)
    return VectorAssembler(inputCols=[f"x{i}" for i in range(k)], outputCol="vec").transform(flat)


def fit(rows: DataFrame, k: int, reg_param: float = 0.0, elastic_net: float = 0.0) -> LinearRegressionModel:
    lr = LinearRegression(featuresCol="vec", labelCol="label", regParam=reg_param, elasticNetParam=elastic_net,
                          fitIntercept=True, standardization=True, solver="auto")
    return lr.fit(_vectors(rows, k))


def score(model: LinearRegressionModel, rows: DataFrame, k: int) -> DataFrame:
    if model.numFeatures != k:
        raise ValueError(f"the model has {model.numFeatures} features, the file gives {k}")
    b = [float(x) for x in model.coefficients.toArray()]
    pred = F.lit(model.intercept)
    for i, c in enumerate(b):
        pred = pred + F.lit(c) * F.col("features")[i]
    return rows.withColumn("prediction", pred)


def report(model: LinearRegressionModel, scored: DataFrame) -> FitReport:
    r = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") - F.col("prediction")) ** 2).alias("mse"),
        F.var_pop("label").alias("var"),
    ).first()
    r2 = None if not r["var"] else 1.0 - r["mse"] / r["var"]
    return FitReport([float(x) for x in model.coefficients.toArray()], float(model.intercept), r["n"], r["mse"], r2)


def write_predictions(scored: DataFrame, out_path: str) -> None:
    """Headerless 'label;prediction' lines, prediction rounded half up to 3 places."""
    scored.select(F.col("label"), F.round("prediction", 3).alias("prediction2")).write.mode("overwrite").csv(
        out_path, sep=";", header=False
    )


def train(spark, path, label, features, model_path, has_header=False, sep=",") -> FitReport:
    """'Modeling': fit, report in-sample errors, save the model."""
    rows = select_positions(read_delimited(spark, path, has_header, sep), label, features).persist()
    try:
        model = fit(rows, len(features))
        model.write().overwrite().save(model_path)
        return report(model, score(model, rows, len(features)))
    finally:
        rows.unpersist()


def apply_saved_model(spark, path, label, features, model_path, out_path, has_header=False, sep=",") -> None:
    """'Application': load the model at model_path, score the file, write predictions."""
    model = LinearRegressionModel.load(model_path)
    rows = select_positions(read_delimited(spark, path, has_header, sep), label, features)
    write_predictions(score(model, rows, len(features)), out_path)


def train_and_apply(spark, path, label, features, model_path, out_path, has_header=False, sep=",") -> FitReport:
    """'Both': fit and save, then score the same rows and write predictions."""
    rows = select_positions(read_delimited(spark, path, has_header, sep), label, features).persist()
    try:
        model = fit(rows, len(features))
        model.write().overwrite().save(model_path)
        scored = score(model, rows, len(features))
        write_predictions(scored, out_path)
        return report(model, scored)
    finally:
        rows.unpersist()
