"""The service's three jobs and their side effects, for a whole log of submissions.

* train (mode 'Modeling'): prepare, fit, evaluate, save the model.
* apply (mode 'Application'): load the model saved at the path, score, write.
* both (mode 'Both' or unset): fit, save, score the training rows, write.

Models live in a registry table keyed by model path (the shape of
`saved_models`); a later save to a path replaces the earlier one.
Predictions are written as headerless `label;prediction` text under each
output folder, the latest submission replacing earlier content.  Every step
is a DataFrame job over all submissions at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.text import java_double_text
from wattline.operators import least_squares as ls
from wattline.operators.joins import keyed_join
from wattline.operators.sequences import asof_latest
from wattline.plans import submissions as sub
from wattline.plans import training as tr
from wattline.sources import delimited
from wattline.sources.tables import replace_folders

RECORD_SUFFIX = "LinearRegressionType.JSON"


def _latest(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Row with the largest (submitted_at, upload_id) per key."""
    pick = F.max_by(F.struct(*cols), F.struct("submitted_at", "upload_id"))
    return df.groupBy(key).agg(pick.alias("_r")).select(key, *[F.col("_r")[c].alias(c) for c in cols if c != key])


class Batch:
    """All stages of one batch of submissions, sharing their inputs.

    uploads, lines: the submission log and the uploaded files' lines;
    models: the model registry (`saved_models` shape) for apply runs.
    """

    def __init__(
        self,
        uploads: DataFrame,
        lines: DataFrame,
        models: DataFrame | None = None,
        reuse: bool = True,
    ):
        self.uploads = uploads
        self.lines = lines
        self.models = models
        # With reuse, stages read by several outputs are computed once and
        # checkpointed to the session's reliable checkpoint folder, which
        # also cuts their lineage.
        self.reuse = reuse
        self._memo: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            df = build()
            if self.reuse:
                from wattline.session import checkpoint_root

                checkpoint_root(df.sparkSession)
                df = df.checkpoint(eager=True)
            self._memo[name] = df
        return self._memo[name]

    def upload_bytes(self) -> int:
        """Measured bound of any per-upload table of the batch (see `delimited.per_upload_bytes`)."""
        return delimited.per_upload_bytes(self.uploads)

    # -- stages ---------------------------------------------------------------
    def validated(self) -> DataFrame:
        return self._stage("validated", lambda: sub.validate(self.uploads, self.lines))

    def prepared(self) -> DataFrame:
        return self._stage("prepared", lambda: sub.prepare(self.uploads, self.lines))

    def training_rows(self) -> DataFrame:
        return self.prepared().filter(sub.is_training(F.col("perform_type")))

    def fits(self) -> DataFrame:
        return self._stage("fits", lambda: tr.ols_fits(self.training_rows()))

    def registry(self) -> DataFrame:
        """Registry rows, copies of one save counted once."""
        return self.models.groupBy("model_id").agg(
            *[F.first(c).alias(c) for c in self.models.columns if c != "model_id"]
        )

    def feature_check(self) -> DataFrame:
        """Application submissions matched with the model they would load."""
        return self._stage("feature_check", self._feature_check)

    def _feature_check(self) -> DataFrame:
        v = self.validated().filter("valid").select("upload_id", "positions")
        apps = (
            self.uploads.filter(F.col("perform_type") == "Application")
            .select("upload_id", "model_path", "submitted_at")
            .join(v, "upload_id")
        )
        reg = self.registry().select("model_path", "saved_at", "model_id", "n_features", "coefficients", "intercept")
        m = asof_latest(
            apps,
            reg,
            ["model_path"],
            "submitted_at",
            "saved_at",
            "model_id",
            ["model_id", "n_features", "coefficients", "intercept"],
        )
        status = (
            F.when(F.col("model_id").isNull(), "no_model")
            .when(F.col("n_features") != F.size("positions"), "mismatch")
            .otherwise("ok")
        )
        return m.select("upload_id", "model_id", status.alias("status"), "coefficients", "intercept")

    def applied(self) -> DataFrame:
        """Scored rows of Application submissions whose model checks out."""
        ok = self.feature_check().filter(F.col("status") == "ok").select(
            "upload_id", "coefficients", "intercept"
        )
        rows = self.prepared().filter(F.col("perform_type") == "Application")
        scored = tr.score(rows, ok, self.upload_bytes())
        return tr.round_prediction(scored).select("upload_id", "line_no", "label", "prediction2")

    def applied_model_errors(self) -> DataFrame:
        """Errors of each applied model on its submission's rows, beside those of a new fit."""
        ok = self.feature_check().filter(F.col("status") == "ok").select("upload_id", "model_id", "coefficients", "intercept")
        rows = self.prepared().filter(F.col("perform_type") == "Application")
        return ls.compare_with_refit(rows, ok, "upload_id")

    def trained_and_applied(self) -> DataFrame:
        rows = self.training_rows().filter(
            F.col("perform_type").isNull() | (F.col("perform_type") == "Both")
        )
        scored = tr.score(rows, self.fits(), self.upload_bytes())
        return tr.round_prediction(scored).select("upload_id", "line_no", "label", "prediction2")

    def train_results(self) -> DataFrame:
        rows = self.training_rows().filter(F.col("perform_type") == "Modeling")
        fits = self.fits()
        met = tr.metrics(tr.score(rows, fits, self.upload_bytes())).select("upload_id", "mse", "r2")
        paths = self.uploads.select("upload_id", "model_path")
        return fits.join(met, "upload_id").join(paths, "upload_id").select(
            "upload_id", "model_path", "coefficients", "intercept", "n_rows", "mse", "r2"
        )

    def saved(self) -> DataFrame:
        """The model each path holds after all training runs, in time order."""
        f = self.fits().join(
            self.uploads.select("upload_id", "model_path", "submitted_at", "feature_indexes", "label_index"),
            "upload_id",
        )
        f = f.withColumn("n_features", F.size(sub.feature_positions(F.col("feature_indexes"))))
        return _latest(
            f, "model_path", ["model_path", "upload_id", "n_features", "coefficients", "intercept"]
        )

    def scoring_outputs(self, scored: DataFrame | None = None) -> DataFrame:
        """Lines each output folder holds after all scoring runs, or those of `scored` (latest wins)."""
        if scored is None:
            scored = self.applied().unionByName(self.trained_and_applied())
        writers = scored.select("upload_id").distinct().join(
            self.uploads.select("upload_id", "out_path", "submitted_at"), "upload_id"
        )
        last = _latest(writers, "out_path", ["out_path", "upload_id"])
        line = F.concat(java_double_text(F.col("label")), F.lit(";"), java_double_text(F.col("prediction2")))
        return keyed_join(scored, last, "upload_id", small_bytes=self.upload_bytes()).select(
            "out_path", line.alias("line")
        )

    def parameters(self) -> DataFrame:
        return tr.parameters_text(self.fits())

    def records(self) -> DataFrame:
        """The job record each record path holds after the batch."""
        v = self.validated().filter("valid").select("upload_id")
        u = self.uploads.filter(F.col("algo_type") == sub.ALGORITHM).join(v, "upload_id")
        u = u.withColumn("record_path", F.concat("model_path", F.lit(RECORD_SUFFIX)))
        cols = [
            "record_path", "upload_id", "out_path", "perform_type", "has_header", "delimiter_code",
            "label_index", "feature_indexes", "model_path", "horizon", "submitted_at",
        ]
        last = _latest(u.select(*cols), "record_path", cols)
        trained = self.parameters().select("upload_id", F.col("parameters").alias("_trained"))
        chk = self.feature_check().filter(F.col("status") == "ok").select(
            "upload_id", "coefficients", "intercept"
        )
        applied = tr.parameters_text(chk).select("upload_id", F.col("parameters").alias("_applied"))
        j = last.join(trained, "upload_id", "left").join(applied, "upload_id", "left")
        params = F.when(
            F.col("perform_type").isNull() | (F.col("perform_type") != "Application"), F.col("_trained")
        ).otherwise(F.col("_applied"))
        return j.select(*[c for c in cols if c != "submitted_at"], params.alias("model_parameters"))

    def status(self) -> DataFrame:
        """The stage at which every submission's run stops, with record counts."""
        v = self.validated().select("upload_id", "valid")
        pc = sub.check_positions(self.uploads, self.lines).select("upload_id", "ok")
        n_rec = delimited.records(self.uploads, self.lines).groupBy("upload_id").agg(
            F.count(F.lit(1)).alias("n_records")
        )
        n_use = self.prepared().groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_usable"))
        chk = self.feature_check().select("upload_id", F.col("status").alias("_chk"))
        u = (
            self.uploads.select("upload_id", "perform_type", "algo_type")
            .join(v, "upload_id", "left")
            .join(pc, "upload_id", "left")
            .join(n_rec, "upload_id", "left")
            .join(n_use, "upload_id", "left")
            .join(chk, "upload_id", "left")
        )
        mode = F.coalesce(F.col("perform_type"), F.lit("Both"))
        usable = F.coalesce(F.col("n_usable"), F.lit(0))
        st = (
            F.when(~F.col("valid"), "invalid_form")
            .when(~F.coalesce(F.col("ok"), F.lit(False)), "bad_positions")
            .when(F.coalesce(F.col("algo_type"), F.lit("")) != sub.ALGORITHM, "no_algorithm")
            .when(usable == 0, "no_rows")
            .when((mode == "Application") & (F.col("_chk") != "ok"), F.col("_chk"))
            .otherwise("ok")
        )
        reached = (st == "ok") | (st == "no_model") | (st == "mismatch") | (st == "no_rows")
        return u.select(
            "upload_id",
            mode.alias("mode"),
            st.alias("status"),
            F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
            F.when(reached, usable).otherwise(0).cast("long").alias("n_usable"),
        )

    def replay(self) -> DataFrame:
        """Every submission in time order, each run seeing earlier runs' models.

        An apply run loads the latest model at its path saved before it,
        either by an earlier training run of this log or in the registry.
        Columns: upload_id, submitted_at, mode, status, model_source,
        model_ref, n_scored.
        """
        st = self.status()
        train_saves = self.fits().join(
            self.uploads.select("upload_id", "model_path", "submitted_at"), "upload_id"
        ).select(
            "model_path",
            F.col("submitted_at").alias("saved_at"),
            F.col("upload_id").alias("ref"),
            F.lit("run").alias("source"),
            F.size("coefficients").alias("n_features"),
        )
        reg = self.registry().select(
            "model_path",
            "saved_at",
            F.col("model_id").alias("ref"),
            F.lit("registry").alias("source"),
            "n_features",
        )
        v = self.validated().select("upload_id", "positions")
        apps = (
            self.uploads.filter(F.col("perform_type") == "Application")
            .select("upload_id", "model_path", "submitted_at")
            .join(v, "upload_id")
        )
        found = asof_latest(
            apps, train_saves.unionByName(reg), ["model_path"], "submitted_at", "saved_at", "ref",
            ["ref", "source", "n_features"],
        )
        fstat = F.when(F.col("ref").isNull(), "no_model").when(
            F.col("n_features") != F.size("positions"), "mismatch"
        ).otherwise("ok")
        fchk = found.select("upload_id", "ref", "source", fstat.alias("_fs"))
        n_scored = self.prepared().groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n"))
        j = (
            st.join(self.uploads.select("upload_id", "submitted_at"), "upload_id")
            .join(fchk, "upload_id", "left")
            .join(n_scored, "upload_id", "left")
        )
        status = F.when(
            (F.col("mode") == "Application") & F.col("status").isin("ok", "no_model", "mismatch"), F.col("_fs")
        ).otherwise(F.col("status"))
        scored = F.when(
            (status == "ok") & (F.col("mode") != "Modeling"), F.coalesce(F.col("_n"), F.lit(0))
        ).otherwise(0)
        return j.select(
            "upload_id",
            "submitted_at",
            "mode",
            status.alias("status"),
            F.when(F.col("mode") == "Application", F.col("source")).alias("model_source"),
            F.when(F.col("mode") == "Application", F.col("ref")).alias("model_ref"),
            scored.cast("long").alias("n_scored"),
        )


# ---- side effects: registry, job records, prediction files ---------------------


def write_registry(saved: DataFrame, path: str) -> None:
    """Store the model of each path, replacing an earlier one of the same path."""
    replace_folders(saved.withColumn("model_key", F.sha2("model_path", 256)), "model_key").parquet(path)


def read_registry(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("model_key")


def write_meter_models(models: DataFrame, path: str) -> None:
    """Store each meter's model, replacing an earlier one of the same meter."""
    replace_folders(models.withColumn("meter", F.col("meter_id")), "meter").parquet(path)


def write_records(records: DataFrame, path: str) -> None:
    """Job records as JSON, one folder per record path, replaced on rewrite."""
    replace_folders(records.withColumn("record_key", F.sha2("record_path", 256)), "record_key").json(path)


def write_predictions(outputs: DataFrame, path: str) -> None:
    """Headerless label;prediction lines, one folder per output path.

    A later run replaces exactly the folders it writes.  `<path>-folders`
    tells which folder (out_key) holds which out_path.
    """
    keyed = outputs.withColumn("out_key", F.sha2("out_path", 256))
    replace_folders(keyed.select("out_key", "line"), "out_key").text(path)
    replace_folders(keyed.select("out_key", "out_path").distinct(), "out_key").parquet(f"{path}-folders")


# ---- SQL statements of the same results, for checking ---------------------------

MODEL_LOAD_SQL = """
WITH saves AS (SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_id) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_path ORDER BY saved_at DESC, model_id DESC) AS rn,
         count(*) OVER (PARTITION BY model_path) AS n_saves
  FROM saves
)
SELECT model_path, model_id, saved_at, n_features, coefficients, intercept, n_saves FROM ranked WHERE rn = 1
"""
