"""Evaluation of labels against predictions or scores, as DataFrames.

ROC and threshold analysis need running totals over the distinct scores in
descending order.  A plain unpartitioned window would pull every distinct
score into one task, so ``running_totals`` does it in two levels: distinct
scores are grouped into range buckets (approximate quantile edges, computed
as one aggregate), each bucket gets the totals of all higher buckets as an
offset (a window over the few bucket rows), and rows take running sums within
their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def confusion_matrix(df: DataFrame, label: str = "actual", prediction: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) in {0,1} x {0,1}, empty cells 0: TN, FP, FN, TP."""
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")) \
               .agg(F.count(F.lit(1)).alias("count"))
    cells = df.sparkSession.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "actual int, predicted int")
    return (cells.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("actual", "predicted"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "actual", prediction: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support; macro and weighted averages; accuracy."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    c = df.agg(F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"), F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
               F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"), F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"))
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, fn + tp

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = [
        ("0", p0, r0, f0, s0), ("1", p1, r1, f1, s1),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), _ratio(tn + tp, n), n),
    ]
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(lab).alias("label"), pr.cast("double").alias("precision"), rc.cast("double").alias("recall"),
                 f.cast("double").alias("f1"), s.cast("long").alias("support")) for lab, pr, rc, f, s in rows])))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    y = F.col(label).cast("int")
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count(F.when(y == 1, 1)).alias("pos"), F.count(F.when(y != 1, 1)).alias("neg"))


def running_totals(df: DataFrame, order_col: str | Sequence[str], sum_cols: Sequence[str], descending: bool = True,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over all rows at or before each row in the given order.

    The order columns must be unique per row (e.g. distinct scores, or
    (date, race_id) pairs).  Buckets are value ranges of the first order
    column, so equal leading values share a bucket.  Runs as range buckets +
    per-bucket offsets, never as one global window.
    """
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    lead = F.col(order_cols[0])
    if dict(df.dtypes)[order_cols[0]] == "date":
        lead = F.unix_date(lead)
    lead = lead.cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    # the bucket edges are a fixed number of values, so they may come to the driver
    found = df.agg(F.percentile_approx(lead, probs, 10000)).first()[0] or []
    edges = F.array(*[F.lit(float(e)) for e in found]) if found else F.array().cast("array<double>")
    bucket = F.size(F.filter(edges, lambda e: e < lead)) if not descending else F.size(F.filter(edges, lambda e: e > lead))
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    w_off = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}")
                                         for c in sum_cols])
    order = [F.desc(c) if descending else F.asc(c) for c in order_cols]
    w_in = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(F.broadcast(offsets), "_bucket")
    return out.withColumns({f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(w_in) for c in sum_cols}) \
              .drop("_bucket", *[f"_off_{c}" for c in sum_cols])


def roc_curve(df: DataFrame, label: str = "actual", score: str = "score") -> DataFrame:
    """One row per distinct score t (plus the (0, 0) point with threshold NULL): fpr, tpr at score >= t, and AUC."""
    sc = score_counts(df, label, score)
    totals = sc.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    r = running_totals(sc, "score", ["pos", "neg"], descending=True)
    valid = (P > 0) & (N > 0)
    fpr = F.when(valid, F.col("cum_neg") / N)
    tpr = F.when(valid, F.col("cum_pos") / P)
    prev_fpr = F.when(valid, (F.col("cum_neg") - F.col("neg")) / N)
    prev_tpr = F.when(valid, (F.col("cum_pos") - F.col("pos")) / P)
    pts = r.select(F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"),
                   ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("_area"))
    auc = pts.agg(F.sum("_area")).scalar()
    origin = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                             F.when(valid, F.lit(0.0)).alias("fpr"), F.when(valid, F.lit(0.0)).alias("tpr"))
    return pts.drop("_area").unionByName(origin).withColumn("auc", F.when(valid, auc))


def auc_value(df: DataFrame, label: str, score: str) -> float | None:
    """Area under the ROC curve (exact trapezoid over distinct scores), or None with one class."""
    return roc_curve(df, label, score).select(F.first("auc")).first()[0]


def threshold_analysis(df: DataFrame, label: str = "actual", score: str = "score", places: int = 3) -> DataFrame:
    """Precision, recall and F1 when predicting score >= t, for every distinct score t; marks the best t."""
    sc = score_counts(df, label, score)
    P = sc.agg(F.sum("pos")).scalar()
    r = running_totals(sc, "score", ["pos", "neg"], descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    prec = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    rec = F.when(P > 0, tp / P).otherwise(F.lit(0.0))
    f1 = 2 * prec * rec / (prec + rec + F.lit(1e-10))
    t = r.select(F.col("score").alias("threshold"), F.bround(prec, places).alias("precision"),
                 F.bround(rec, places).alias("recall"), F.bround(f1, places).alias("f1"))
    best = t.agg(F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold")))).scalar()
    return t.withColumn("is_best", F.col("threshold") == best)


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """rows, MAE, RMSE and R squared (NULL when the actuals are constant)."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    m = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(a - p)).alias("mae"),
               F.sqrt(F.avg((a - p) * (a - p))).alias("rmse"), F.sum((a - p) * (a - p)).alias("_sse"),
               F.avg(a).alias("_mean"))
    sst = df.agg(F.sum((a - F.lit(m.select("_mean").scalar())) ** 2)).scalar()
    return m.select("rows", "mae", "rmse", F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"))
