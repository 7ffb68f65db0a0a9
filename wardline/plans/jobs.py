"""Named jobs: each takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame.

Jobs that write tables (windows, quarantine, models, reports) write them to a
fresh folder below the session's ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import STEP, WINDOW_KEY
from wardline.models.store import SavedModel, load_model
from wardline.operators import cohort as cohort_ops
from wardline.operators import history as history_ops
from wardline.operators import intervals as interval_ops
from wardline.operators import metrics as metric_ops
from wardline.operators import quality as quality_ops
from wardline.operators.scale import label_stats, restore
from wardline.operators.sequences import flatten_windows
from wardline.plans import by_split, item_effects, modeling, patient_models, sequence_training, window_updates
from wardline.plans.enriched import build_enriched_set
from wardline.plans.forecasting import forecast
from wardline.plans.tree_training import fit_trees, score_trees
from wardline.plans.training_set import (NO_STEPS, LabelSet, Options, StepMatrix, TrainingSet, build_labels,
                                         build_training_set as build_windows)
from wardline.session import new_work_dir, stable_dir
from wardline.sources import exports as export_ops
from wardline.sources.cache import cached_exports
from wardline.sources.csv_folder import import_folder
from wardline.sources.head import head_rows as cap_rows
from wardline.sources.tables import EVENT_COLUMNS, read_clinical, read_table

WINDOW_LENGTH = 10
ROW_CAP = 1_000_000
UPDATE_SPAN = timedelta(days=60)


# ---------------------------------------------------------------- helpers

def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_clinical(spark, tables_dir)


def _matrix(spark: SparkSession, tables_dir: str, **options) -> StepMatrix:
    t = _tables(spark, tables_dir)
    return StepMatrix(t["chartevents"], t["labevents"], t["admissions"], Options(**options))


def _training_set(spark: SparkSession, tables_dir: str, job: str, row_cap: int | None = None,
                  **options) -> TrainingSet:
    t = _tables(spark, tables_dir)
    if row_cap is not None:
        t = {k: cap_rows(v, row_cap) for k, v in t.items()}
    return build_windows(spark, t["chartevents"], t["labevents"], t["admissions"],
                         new_work_dir(spark, job), Options(**options))


def _labels(spark: SparkSession, tables_dir: str) -> LabelSet:
    t = _tables(spark, tables_dir)
    return build_labels(t["chartevents"], t["labevents"], t["admissions"])


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality_ops.tagged_sources(t["chartevents"], t["labevents"])


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- training set

def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled ten-step windows per stay, labelled with hours left, raw and standardized."""
    ts = _training_set(spark, tables_dir, "build_training_set")
    return _write_and_read(spark, ts.windows.select(*WINDOW_KEY, "xs", "y_hours", "y_z"), f"{ts.path}/windows")


def training_set_row_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training windows built from only the first million rows of each table."""
    ts = _training_set(spark, tables_dir, "training_set_row_capped", row_cap=ROW_CAP)
    return _write_and_read(spark, ts.windows.select(*WINDOW_KEY, "xs", "y_hours", "y_z"), f"{ts.path}/windows")


def csv_folder_training_set(spark: SparkSession, csv_folder: str) -> DataFrame:
    """The training windows of a folder of exported CSV files, which are first written as typed tables."""
    tables_dir = new_work_dir(spark, "csv_folder_training_set")
    import_folder(spark, csv_folder, tables_dir)
    return build_training_set(spark, tables_dir)


def update_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows saved as of two months before the latest stored row, then brought up to date."""
    chart, lab = (read_table(spark, tables_dir, name, [*EVENT_COLUMNS, "storetime"]) for name in ["chartevents", "labevents"])
    admissions = _tables(spark, tables_dir)["admissions"]
    table_dir = new_work_dir(spark, "update_training_set")
    latest = window_updates.latest_stored(chart, lab)
    if latest is None:
        raise ValueError(NO_STEPS)
    window_updates.create_windows(spark, chart, lab, admissions, table_dir, latest - UPDATE_SPAN, WINDOW_LENGTH)
    window_updates.update_windows(spark, chart, lab, admissions, table_dir)
    return window_updates.read_windows(spark, table_dir)


def enriched_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training windows with patient and admission records and how each item was measured."""
    t = _tables(spark, tables_dir)
    return build_enriched_set(spark, t["chartevents"], t["labevents"], read_table(spark, tables_dir, "admissions"),
                              read_table(spark, tables_dir, "patients"), new_work_dir(spark, "enriched_training_set"))


def steps_with_hours_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each step's measurements (one slot per item, no fill) and hours left until discharge."""
    from wardline.functions.time import hours_between
    m = _matrix(spark, tables_dir)
    return m.dense().select(*STEP, "vals",
                            hours_between(F.col("charttime"), F.col("end_time")).alias("hours_left"))


def first_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per (stay, time, death flag, item): chart beats lab, then the lower row id."""
    m = _matrix(spark, tables_dir)
    return m.cells.select(*STEP, "itemid", "value", F.col("src").cast("int"), "row_id")


def pivot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix: one row per step, one slot per item in ascending item order."""
    return _matrix(spark, tables_dir).dense().select(*STEP, "vals")


def feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item vocabulary fixing feature order, with cell and step counts per item."""
    m = _matrix(spark, tables_dir)
    counts = (m.sparse_steps.select(F.explode(F.map_keys("m")).alias("itemid"))
              .groupBy("itemid").agg(F.count(F.lit(1)).alias("n_cells")))
    w = Window.orderBy("itemid")  # one row per item
    return counts.select("itemid", (F.row_number().over(w) - 1).cast("int").alias("idx"),
                         "n_cells", F.col("n_cells").alias("n_steps"))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's last known value carried forward over all steps in key order."""
    return (_matrix(spark, tables_dir).filled("global")
            .select(*STEP, F.col("ffill").alias("vals")))


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forward-filled matrix with leading gaps filled from each item's first value."""
    return (_matrix(spark, tables_dir).filled("global")
            .select(*STEP, F.col("filled").alias("vals")))


def fill_within_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward then backward fill inside each stay; steps of stays missing an item drop."""
    return (_matrix(spark, tables_dir).filled("stay")
            .select(*STEP, F.col("filled").alias("vals")))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps that hold a value for every vocabulary item before any fill."""
    return (_matrix(spark, tables_dir).dense().select(*STEP, "vals")
            .where(F.forall("vals", lambda v: v.isNotNull())))


def global_fill_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: gaps filled, and how many were filled from another stay or subject."""
    m = _matrix(spark, tables_dir)
    vocab = F.array(*[F.lit(v).cast("long") for v in m.stats.vocab])
    filled = m.filled("global", col="sources")
    gaps = (filled.select("subject_id", "hadm_id", F.posexplode(
                F.arrays_zip(F.col("sources").alias("orig"), F.col("filled").alias("src"))).alias("k", "z"))
            .where(F.col("z.orig").isNull()))
    from_other_stay = (F.col("z.src.s") != F.col("subject_id")) | (F.col("z.src.h") != F.col("hadm_id"))
    per_item = gaps.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_filled"),
        F.count(F.when(from_other_stay, 1)).alias("n_foreign"),
        F.count(F.when(F.col("z.src.s") != F.col("subject_id"), 1)).alias("n_foreign_subject"))
    all_items = spark.range(m.stats.width).select(F.col("id").cast("int").alias("k"))
    return (all_items.join(per_item, "k", "left")
            .select(vocab[F.col("k")].alias("itemid"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["n_filled", "n_foreign", "n_foreign_subject"]]))


def require_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step and window counts of the training-set job; fails when either is zero."""
    ts = _labels(spark, tables_dir)  # raises when either is zero
    steps = ts.matrix.sparse_steps.agg(F.count(F.lit(1)).alias("n_steps"))
    return steps.select("n_steps", F.lit(ts.n_windows).cast("long").alias("n_windows"))


def fit_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: smallest and largest cell value, the unit-range scaler's fit."""
    m = _matrix(spark, tables_dir)
    return (m.sparse_steps.select(F.explode("m").alias("itemid", "value"))
            .groupBy("itemid").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))


def apply_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The globally filled matrix scaled to the unit range per item."""
    return _matrix(spark, tables_dir).scaled("global").select(*STEP, "x")


def hours_to_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from each step to its stay's recorded discharge (negative after it)."""
    from wardline.functions.time import hours_between
    m = _matrix(spark, tables_dir)
    return m.sparse_steps.select(*STEP, hours_between(F.col("charttime"), F.col("end_time"))
                                 .alias("hours_left"))


def number_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each step's 0-based position in its stay's time order and the stay's length."""
    return _matrix(spark, tables_dir).numbered().select(*STEP, "step", "n_steps")


def _stay_lengths(m: StepMatrix) -> DataFrame:
    return (m.sparse_steps.groupBy("subject_id", "hadm_id")
            .agg(F.count(F.lit(1)).alias("n_steps"),
                 F.max(F.col("end_time").isNotNull().cast("int")).alias("has_end")))


def filter_long_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays with strictly more steps than the window length, and their window count."""
    lengths = _stay_lengths(_matrix(spark, tables_dir))
    return (lengths.where(F.col("n_steps") > WINDOW_LENGTH)
            .select("subject_id", "hadm_id", "n_steps",
                    (F.col("n_steps") - WINDOW_LENGTH).alias("n_windows")))


def windows_per_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps, windows and labelled windows contributed by each stay."""
    lengths = _stay_lengths(_matrix(spark, tables_dir))
    n_windows = F.greatest(F.col("n_steps") - WINDOW_LENGTH, F.lit(0))
    return lengths.select("subject_id", "hadm_id", "n_steps", n_windows.alias("n_windows"),
                          F.when(F.col("has_end") == 1, n_windows).otherwise(0).cast("long")
                          .alias("n_labelled"))


def sliding_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping windows of ten consecutive scaled steps, stride one."""
    return _matrix(spark, tables_dir).windows().select(*WINDOW_KEY, "xs")


def next_step_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's label: hours left at the first step after it (NULL kept)."""
    return _matrix(spark, tables_dir).labels().select(*WINDOW_KEY, "label_time", "y_hours")


def sequence_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled window flattened to one vector, with the tensor shape."""
    ts = _training_set(spark, tables_dir, "sequence_tensor")
    return flatten_windows(ts.windows, ts.stats.width, ts.options.window)


def target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, population std, min, max and negatives of the window labels."""
    ts = _labels(spark, tables_dir)
    return label_stats(ts.windows)


def standardize_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window labels standardized with the label mean and population std."""
    ts = _labels(spark, tables_dir)
    return ts.windows.select(*WINDOW_KEY, "y_hours", "y_z")


def restore_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized labels turned back into hours with the saved statistics."""
    ts = _labels(spark, tables_dir)
    return ts.windows.select(*WINDOW_KEY, "y_z",
                             restore(F.col("y_z"), ts.label_mean, ts.label_std).alias("y_restored"))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window on train or test, about 80/20, by a seeded hash of its keys."""
    ts = _labels(spark, tables_dir)
    return modeling.split_windows(ts.windows.select(*WINDOW_KEY))


def split_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leak-free split: a seeded hash of the subject decides every window's side."""
    ts = _labels(spark, tables_dir)
    return modeling.split_windows(ts.windows.select(*WINDOW_KEY), by="subject")


def split_leakage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the window-level split leaks: stays and subjects on both sides."""
    ts = _labels(spark, tables_dir)
    rows = modeling.split_windows(ts.windows.select(*WINDOW_KEY))
    is_test = (F.col("split") == "test").cast("int")
    stays = rows.groupBy("subject_id", "hadm_id").agg(F.min(is_test).alias("lo"), F.max(is_test).alias("hi"))
    subjects = (stays.groupBy("subject_id")
                .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    counts = rows.agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                      F.count(F.when(F.col("split") == "test", 1)).alias("n_test")).collect()[0]
    stay_agg = stays.agg(F.count(F.when(F.col("lo") < F.col("hi"), 1)).alias("stays_both"),
                         F.count(F.lit(1)).alias("stays_total"))
    subj_agg = subjects.agg(F.count(F.when(F.col("lo") < F.col("hi"), 1)).alias("subjects_both"),
                            F.count(F.lit(1)).alias("subjects_total")).collect()[0]
    return stay_agg.select(F.lit(counts.n_train).cast("long").alias("n_train"),
                           F.lit(counts.n_test).cast("long").alias("n_test"),
                           "stays_both", F.lit(subj_agg.subjects_both).cast("long").alias("subjects_both"),
                           "stays_total", F.lit(subj_agg.subjects_total).cast("long").alias("subjects_total"))


def _leak_free_set(spark: SparkSession, tables_dir: str, job: str) -> by_split.LeakFreeSet:
    t = _tables(spark, tables_dir)
    return by_split.build_leak_free_set(spark, t["chartevents"], t["labevents"], t["admissions"],
                                        new_work_dir(spark, job), WINDOW_LENGTH)


def leak_free_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training windows split by patient, with every statistic taken from train patients."""
    return _leak_free_set(spark, tables_dir, "leak_free_training_set").windows


def feature_drift_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: mean and range of scaled features on train and on test windows."""
    return by_split.feature_drift(_matrix(spark, tables_dir))


def baseline_mean_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the mean train label for every test window: the bar to beat."""
    ts = _labels(spark, tables_dir)
    return modeling.mean_baseline(modeling.split_windows(ts.windows))


def approx_label_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the window labels in hours (bounded sketch)."""
    ts = _labels(spark, tables_dir)
    qs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    values = ts.windows.agg(F.percentile_approx("y_hours", qs, 10_000).alias("v"))
    return (values.select(F.posexplode("v").alias("i", "value"))
            .select(F.array(*[F.lit(q) for q in qs])[F.col("i")].alias("q"), "value"))


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage from the raw tables to the windows."""
    t = _tables(spark, tables_dir)
    patients = read_table(spark, tables_dir, "patients", ["row_id"])
    ts = build_windows(spark, t["chartevents"], t["labevents"], t["admissions"],
                       new_work_dir(spark, "cohort_funnel"), Options())
    m = ts.matrix
    from wardline.operators.cells import usable_measurements
    cohort_rows = cohort_ops.observed_cohort(t["admissions"], t["chartevents"])

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")

    stays = _stay_lengths(m)
    split = modeling.split_windows(ts.windows.select(*WINDOW_KEY, "y_hours"))
    parts = [
        count("chartevents_rows", t["chartevents"]), count("labevents_rows", t["labevents"]),
        count("admissions_rows", t["admissions"]), count("patients_rows", patients),
        count("cohort_rows", cohort_rows),
        count("cohort_stays", cohort_rows.select("hadm_id").distinct()),
        count("usable_measurements", usable_measurements(m.events)),
        count("cells", m.sparse_steps.select(F.explode(F.map_keys("m")))),
        count("steps", m.sparse_steps),
        count("stays_with_window", stays.where(F.col("n_steps") > WINDOW_LENGTH)),
        count("windows", ts.windows),
        count("negative_labels", ts.windows.where(F.col("y_hours") < 0)),
        count("test_windows", split.where(F.col("split") == "test")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- cohort and joins

def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows (src 0) stacked on lab rows (src 1), copies kept."""
    t = _tables(spark, tables_dir)
    return cohort_ops.union_sources(t["chartevents"], t["labevents"])


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stay ids in chart events with their row counts."""
    return cohort_ops.distinct_keys(read_table(spark, tables_dir, "chartevents", ["hadm_id"]))


def observed_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission rows whose stay has at least one chart event."""
    adm = read_table(spark, tables_dir, "admissions",
                     ["row_id", "subject_id", "hadm_id", "dischtime", "hospital_expire_flag"])
    return (cohort_ops.observed_cohort(adm, read_table(spark, tables_dir, "chartevents", ["hadm_id"]))
            .select("row_id", "subject_id", "hadm_id", "dischtime", "hospital_expire_flag"))


def cohort_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart and lab rows of cohort stays, each with its stay's death flag."""
    t = _tables(spark, tables_dir)
    m = StepMatrix(t["chartevents"], t["labevents"], t["admissions"], Options())
    return m.events.select("src", "row_id", "subject_id", "hadm_id", "charttime", "itemid",
                           "value", "hospital_expire_flag")


def lookup_end_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay's end: the discharge time of its first admission record."""
    return cohort_ops.lookup_end_time(
        read_table(spark, tables_dir, "admissions", ["row_id", "hadm_id", "dischtime"]))


def conflicting_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay ids recorded more than once, and which fields disagree."""
    return cohort_ops.conflicting_admissions(read_table(spark, tables_dir, "admissions"))


def attach_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission records with their patient's attributes (left join)."""
    return cohort_ops.attach_entity(read_table(spark, tables_dir, "admissions"),
                                    read_table(spark, tables_dir, "patients"))


# ---------------------------------------------------------------- measurement quality

def dedup_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per chart row id with its copy count; corrections stay."""
    return quality_ops.dedup_measurements(read_table(spark, tables_dir, "chartevents"))


def clean_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw measurement text next to its cleaned number (or NULL)."""
    return quality_ops.cleaned_values(_tagged(spark, tables_dir))


def drop_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement rows whose value cleans to a number."""
    return quality_ops.drop_missing_values(_tagged(spark, tables_dir))


def quarantine_unparsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose text is not a usable number, with the reason; written to their own table."""
    rows = quality_ops.quarantine_unparsed_values(_tagged(spark, tables_dir))
    return _write_and_read(spark, rows, new_work_dir(spark, "quarantine_unparsed_values") + "/quarantine")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, why measurement rows fail to reach the training data."""
    t = _tables(spark, tables_dir)
    cohort = cohort_ops.observed_cohort(t["admissions"], t["chartevents"])
    return quality_ops.data_quality_report(_tagged(spark, tables_dir), cohort)


def post_discharge_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stay, measurements charted after its end time."""
    ends = cohort_ops.lookup_end_time(
        read_table(spark, tables_dir, "admissions", ["row_id", "hadm_id", "dischtime"]))
    return quality_ops.post_discharge_measurements(_tagged(spark, tables_dir), ends)


def stay_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stay id: recorded length in hours and its chart and lab row counts."""
    return quality_ops.stay_length_profile(
        read_table(spark, tables_dir, "admissions"),
        read_table(spark, tables_dir, "chartevents", ["row_id", "hadm_id"]),
        read_table(spark, tables_dir, "labevents", ["row_id", "hadm_id"]))


def item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: occurrence, usable text, stays measured and value range."""
    return quality_ops.item_coverage(_tagged(spark, tables_dir))


def approx_distinct_stays_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stays per item over the whole event log."""
    cols = ["subject_id", "hadm_id", "itemid"]
    return quality_ops.approx_distinct_stays_per_item(
        read_table(spark, tables_dir, "chartevents", cols),
        read_table(spark, tables_dir, "labevents", cols))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of storage: chart rows that came over a day late, and the steps they changed."""
    return quality_ops.late_arrivals(read_table(spark, tables_dir, "chartevents"))


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first million chart rows in export order, before any filter."""
    return cap_rows(read_table(spark, tables_dir, "chartevents"), ROW_CAP)


# ---------------------------------------------------------------- raw CSV exports

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines", ["path", "line_no", "line"])


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported CSV data line as a map from header name to field."""
    return export_ops.scan_csv(_lines(spark, tables_dir))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's header checked against the columns its kind requires."""
    return export_ops.resolve_columns(_lines(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time field of the exports, parsed, with invalid text flagged."""
    return export_ops.parse_timestamps(_lines(spark, tables_dir))


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart and lab exports as one typed measurement table; bad files quarantined."""
    rows, rejected = export_ops.ingest_exports(_lines(spark, tables_dir))
    out = new_work_dir(spark, "ingest_exports")
    rejected.write.parquet(f"{out}/rejected_files")
    return _write_and_read(spark, rows, f"{out}/measurements")


def ingest_stay_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission and patient exports as typed records; bad files quarantined.

    Each kind is also written as a table of its own columns.
    """
    rows, rejected = export_ops.ingest_stay_records(_lines(spark, tables_dir))
    out = new_work_dir(spark, "ingest_stay_records")
    rejected.write.parquet(f"{out}/rejected_files")
    written = _write_and_read(spark, rows, f"{out}/records")
    (written.where("source = 'admission'").drop("source", "gender", "dob").write.parquet(f"{out}/admissions"))
    (written.where("source = 'patient'").select("path", "line_no", "subject_id", "gender", "dob")
     .write.parquet(f"{out}/patients"))
    return written


def cached_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed exports, served from a copy that is rebuilt only for changed files."""
    return cached_exports(spark, _lines(spark, tables_dir), stable_dir(spark, "cache/exports"))


# ---------------------------------------------------------------- scored windows

def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def compare_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored window's actual hours, prediction and error."""
    return metric_ops.compare_predictions(_predictions(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R² per run and split, in hours."""
    return metric_ops.regression_metrics(_predictions(spark, tables_dir))


def huber_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Huber loss and MAE per run and split."""
    return metric_ops.huber_loss(_predictions(spark, tables_dir))


def prediction_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ends of the ideal-fit line of each run's test scatter."""
    return metric_ops.prediction_range(_predictions(spark, tables_dir))


def error_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error per 100-hour band of actual hours left."""
    return metric_ops.error_by_band(_predictions(spark, tables_dir))


def sample_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five test pairs of each run."""
    return metric_ops.sample_predictions(_predictions(spark, tables_dir))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the test error report; the band table and first pairs are written beside it."""
    preds = _predictions(spark, tables_dir)
    out = new_work_dir(spark, "evaluation_report")
    metric_ops.error_by_band(preds).write.parquet(f"{out}/error_by_band")
    metric_ops.sample_predictions(preds).write.parquet(f"{out}/sample_predictions")
    return _write_and_read(spark, metric_ops.evaluation_report(preds), f"{out}/report")


def error_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: train and test MAE and their gap."""
    return metric_ops.error_by_split(_predictions(spark, tables_dir))


def error_by_stay_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error per 500-hour band of the stay's recorded length, per run."""
    lengths = quality_ops.stay_lengths(
        read_table(spark, tables_dir, "admissions", ["row_id", "hadm_id", "admittime", "dischtime"]))
    return metric_ops.error_by_stay_length(_predictions(spark, tables_dir), lengths)


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A range for each forecast that holds the true hours nine times in ten.

    The half-widths, for use on new forecasts, and the share covered are written beside it.
    """
    out = new_work_dir(spark, "forecast_intervals")
    predictions = _predictions(spark, tables_dir)
    calibration, forecasts = interval_ops.split_for_intervals(predictions)
    widths = _write_and_read(spark, interval_ops.half_widths(calibration, predictions), f"{out}/half_widths")
    ranges = _write_and_read(spark, interval_ops.with_intervals(forecasts, widths), f"{out}/intervals")
    interval_ops.coverage(ranges).write.parquet(f"{out}/coverage")
    return ranges


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute test error per run."""
    return metric_ops.approx_error_quantiles(_predictions(spark, tables_dir))


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean learning curve of each run after resumed runs re-logged epochs, written as a table."""
    curves = history_ops.training_history(read_table(spark, tables_dir, "epoch_history"))
    return _write_and_read(spark, curves, new_work_dir(spark, "training_history") + "/history")


def select_best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: where early stopping halts and which epoch's model is kept."""
    return history_ops.select_best_epoch(read_table(spark, tables_dir, "epoch_history"))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three runs with the lowest test MAE, with their best epochs."""
    errors = metric_ops.error_by_split(_predictions(spark, tables_dir))
    best = history_ops.select_best_epoch(read_table(spark, tables_dir, "epoch_history"))
    return history_ops.run_leaderboard(errors, best.select("run_id", "best_epoch", "best_val_loss"))


# ---------------------------------------------------------------- models

def huber_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear model minimizing mean Huber loss on train windows, and its losses."""
    ts = _training_set(spark, tables_dir, "huber_linear_fit")
    fitted = modeling.fit_regressor(ts)
    test = modeling.huber_objective(fitted.saved.model, fitted.rows.where(F.col("split") == "test"))
    return test.select(F.lit(fitted.n_train).cast("long").alias("n_train"),
                       F.lit(fitted.objective).cast("double").alias("objective"),
                       F.col("huber").alias("test_huber"))


def _fit_and_save(spark: SparkSession, tables_dir: str, job: str):
    ts = _training_set(spark, tables_dir, job)
    fitted = modeling.fit_regressor(ts)
    loaded = modeling.save_and_load(spark, fitted.saved, f"{ts.path}/model")
    return ts, fitted, loaded


def fit_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the Huber linear regressor on train windows and score the test windows in hours."""
    _, fitted, loaded = _fit_and_save(spark, tables_dir, "fit_regressor")
    test = fitted.rows.where(F.col("split") == "test")
    return modeling.score(loaded, test).select(*WINDOW_KEY, "y_hours", "pred_hours")


def save_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a fitted model before saving and after loading it back."""
    ts, fitted, loaded = _fit_and_save(spark, tables_dir, "save_load_model")
    kept = load_model(spark, f"{ts.path}/no_such_model", current=loaded)
    test = fitted.rows.where(F.col("split") == "test")
    return test.select(*WINDOW_KEY,
                       modeling.predict_hours(fitted.saved, F.col("features")).alias("pred_before"),
                       modeling.predict_hours(kept, F.col("features")).alias("pred_after"))


def score_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a saved model to every window rebuilt from the tables with its saved settings."""
    ts, _, loaded = _fit_and_save(spark, tables_dir, "score_windows")
    t = _tables(spark, tables_dir)
    m = StepMatrix(t["chartevents"], t["labevents"], t["admissions"],
                   Options(window=loaded.window, fill_scope=loaded.fill_scope),
                   scaler=(loaded.vocab, loaded.lo, loaded.hi, loaded.first))
    windows = m.windows().where(F.col("y_hours").isNotNull())
    rows = windows.select(*WINDOW_KEY, F.flatten("xs").alias("features"))
    return modeling.score(loaded, rows).select(*WINDOW_KEY, "pred_z", "pred_hours")


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit boosted trees until other patients' error stops falling; score the test windows in hours.

    Train and test predictions are written as a run named ``boosted_trees``.
    """
    ts = _training_set(spark, tables_dir, "fit_boosted_trees")
    rows = modeling.features_of(ts)
    trees = fit_trees(rows.where("split = 'train'"), modeling.SPLIT_SEED, step_width=ts.stats.width)
    loaded = modeling.save_and_load(spark, modeling.with_settings(ts, trees), f"{ts.path}/model")
    modeling.append_run(score_trees(loaded, rows), "boosted_trees", f"{ts.path}/predictions")
    return (spark.read.parquet(f"{ts.path}/predictions").where("split = 'test'")
            .select(*WINDOW_KEY, F.col("actual_hours").alias("y_hours"), F.col("predicted_hours").alias("pred_hours")))


def _progress_dir(spark: SparkSession, ts: TrainingSet) -> str:
    """The training folder that belongs to exactly these windows."""
    row = F.xxhash64(*WINDOW_KEY, "xs", "y_hours")
    digest = ts.windows.agg(F.bit_xor(row).alias("x"), F.sum(F.pmod(row, F.lit(2147483647))).alias("s")).first()
    return stable_dir(spark, f"sequence_model/{ts.n_windows}-{digest.x & (2 ** 64 - 1):016x}-{digest.s:x}")


def _trained_network(spark: SparkSession, ts: TrainingSet) -> SavedModel:
    """The recurrent network of these windows, saved and loaded.

    Training progress is kept per content of the windows: started again after a stop, or by
    another job, training goes on after the last finished epoch.
    """
    fit = sequence_training.fit_sequence_model(spark, ts, _progress_dir(spark, ts))
    return modeling.save_and_load(spark, modeling.with_settings(ts, fit.model), f"{ts.path}/network")


def fit_sequence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the recurrent network data-parallel with early stopping; score the test windows."""
    ts = _training_set(spark, tables_dir, "fit_sequence_model")
    test = modeling.split_windows(ts.windows).where(F.col("split") == "test")
    out = sequence_training.score_windows(spark, _trained_network(spark, ts), test)
    return _write_and_read(spark, out.select(*WINDOW_KEY, "y_hours", "pred_hours"), f"{ts.path}/test_predictions")


def forecast_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours left until discharge from each stay's latest ten steps, by the saved network."""
    ts = _training_set(spark, tables_dir, "forecast_stays")
    t = _tables(spark, tables_dir)
    return forecast(spark, _trained_network(spark, ts), t["chartevents"], t["labevents"], t["admissions"])


def compare_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of every learner and of the mean, from one written table of predictions."""
    ts = _training_set(spark, tables_dir, "compare_learners")
    fitted = modeling.fit_regressor(ts)
    mean = fitted.rows.where(F.col("split") == "train").agg(F.avg("y_hours")).first()[0]
    runs = {
        "mean": fitted.rows.withColumn("pred_hours", F.lit(mean)),
        "regressor": modeling.score(fitted.saved, fitted.rows),
        "recurrent": sequence_training.score_windows(spark, _trained_network(spark, ts),
                                                     modeling.split_windows(ts.windows)),
    }
    for run_id, rows in runs.items():
        modeling.append_run(rows, run_id, f"{ts.path}/predictions")
    return metric_ops.evaluation_report(spark.read.parquet(f"{ts.path}/predictions"))


def fill_scope_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What filling gaps across stays costs: one linear model per fill scope and its test error."""
    return item_effects.compare_fill_scopes(_training_set(spark, tables_dir, "fill_scope_comparison"))


def item_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the test error changes when one item's information is taken away."""
    return item_effects.item_importance(spark, _training_set(spark, tables_dir, "item_importance"))


def tune_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the linear forecaster's penalty by cross-validation over patients, and save that model."""
    return patient_models.tune_penalty(spark, _leak_free_set(spark, tables_dir, "tune_penalty"))


def models_by_stay_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of one model per phase of a stay next to that of one shared model."""
    data = _leak_free_set(spark, tables_dir, "models_by_stay_phase")
    admissions = read_table(spark, tables_dir, "admissions", ["row_id", "hadm_id", "admittime"])
    return patient_models.compare_phase_models(spark, data, admissions)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, split, fit, save, reload, score the test windows and report error in hours."""
    ts, fitted, loaded = _fit_and_save(spark, tables_dir, "train_and_evaluate")
    test = modeling.score(loaded, fitted.rows.where(F.col("split") == "test"))
    preds = _write_and_read(spark, test.select(*WINDOW_KEY, "y_hours", "pred_hours"),
                            f"{ts.path}/test_predictions")
    base = modeling.mean_baseline(fitted.rows).collect()[0]
    e = F.col("pred_hours") - F.col("y_hours")
    return preds.agg(F.lit(base.n_train).cast("long").alias("n_train"),
                     F.lit(base.n_test).cast("long").alias("n_test"),
                     F.avg(F.abs(e)).alias("mae_hours"), F.sqrt(F.avg(e * e)).alias("rmse_hours"),
                     F.lit(base.test_mae).cast("double").alias("baseline_mae_hours"))
