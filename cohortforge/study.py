"""Study parameters: names, code lists and crosswalks of one cohort release.

Operators take these values as arguments; this module holds the defaults of
the sleep cohort the library was built for.  The code lists and labels below
must stay exactly as written, because the harmonized release is defined by
them.
"""

from __future__ import annotations

from pyspark.sql import types as T

STUDY = "cohort"
RELEASE_VERSION = "0.8.0"

VISIT_KEYS = ("subject_id", "visit_no")
FILE_ORDER = "row_ord"

# Harmonized sex labels of visit extract codes.
VISIT_SEX_LABELS = {"M": "male", "F": "female", ".": "not reported"}
# Harmonized race labels of visit extract race codes (4 is not a listed code).
RACE_LABELS = {
    0: "asian",
    1: "black or african american",
    2: "hispanic",
    3: "american indian or alaska native",
    5: "white",
}
# Ever-smoker labels of the visit `smoke` answer.
EVER_SMOKER_LABELS = {"N": "no", "Y": "yes"}
# Survey answer codes: sex 1 male, 2 female; current smoker 1 yes, 2 no.
SURVEY_SEX_LABELS = {1.0: "male", 2.0: "female"}
SURVEY_SMOKER_LABELS = {1.0: "yes", 2.0: "no"}
NOT_REPORTED = "not reported"

# Season answers of the survey month question, replaced by a month (spring,
# summer, fall).
SEASON_TO_MONTH = {21.0: 4.0, 22.0: 7.0, 23.0: 10.0}

AGE_TOP_CODE_ABOVE = 89
AGE_TOP_CODE_VALUE = 90

# Survey crosswalk: per harmonized measure, the question of waves 1, 2 and 3.
SURVEY_MEASURES = (
    "harm_current_smoker",
    "harm_age",
    "harm_sex",
    "height_feet",
    "height_inches",
    "weight_lbs",
)
SURVEY_CROSSWALK = {
    "harm_current_smoker": ("q21_s1", "q22_s2", "q18_s3"),
    "harm_age": ("q23_s1", "q25_s2", "q37a_s3"),
    "harm_sex": ("q23a_s1", "q25a_s2", "q37b_s3"),
    "height_feet": ("q24a_s1", "q26a_s2", "q38a_s3"),
    "height_inches": ("q24b_s1", "q26b_s2", "q38b_s3"),
    "weight_lbs": ("q25_s1", "q27_s2", "q39_s3"),
}
SURVEY_WAVES = ("S1", "S2", "S3")
# The eighteen wave questions in release order: wave 1, then 2, then 3.
SURVEY_WAVE_QUESTIONS = (
    "q21_s1", "q23_s1", "q23a_s1", "q24a_s1", "q24b_s1", "q25_s1",
    "q22_s2", "q25_s2", "q25a_s2", "q26a_s2", "q26b_s2", "q27_s2",
    "q18_s3", "q37a_s3", "q37b_s3", "q38a_s3", "q38b_s3", "q39_s3",
)
SURVEY_MONTH_QUESTION = "q17b_s1"

# Visit measures copied to harmonized names, in harmonized column order.
MEASURE_ALIASES = (
    ("bmi", "harm_bmi"),
    ("sbp_mean", "harm_bp_systolic"),
    ("dbp_mean", "harm_bp_diastolic"),
    ("ahi", "harm_ahi_hp4u_aasm15"),
    ("ahi3", "harm_ahi_hp3u"),
    ("tst", "harm_tst_f1"),
    ("se", "harm_ttleffsp_f1"),
    ("sleep_latency", "harm_ttllatsp_f1"),
    ("rem_latency", "harm_ttlprdsp_s1sr"),
    ("waso", "harm_waso_f1"),
    ("pcttststagen1", "harm_pctdursp_s1"),
    ("pcttststagen2", "harm_pctdursp_s2"),
    ("pcttststage34", "harm_pctdursp_s3"),
    ("pcttstrem", "harm_pctdursp_sr"),
    ("mean_desat_dur", "harm_avgdurah_hp4u"),
    ("ptstl90", "harm_pctdursp_salt90"),
    ("avgo2sattst", "harm_avglvlsa"),
    ("minsao2tst", "harm_minlvlsa"),
)

HARMONIZED_SCHEMA = T.StructType(
    [
        T.StructField("harm_id", T.LongType()),
        T.StructField("harm_visit", T.StringType()),
        T.StructField("visit_no", T.IntegerType()),
        T.StructField("harm_age", T.DoubleType()),
        T.StructField("harm_age_gt89", T.StringType()),
        T.StructField("harm_sex", T.StringType()),
        T.StructField("harm_race", T.StringType()),
        T.StructField("harm_bmi", T.DoubleType()),
        T.StructField("harm_bp_systolic", T.DoubleType()),
        T.StructField("harm_bp_diastolic", T.DoubleType()),
        T.StructField("harm_current_smoker", T.StringType()),
        T.StructField("harm_ever_smoker", T.StringType()),
    ]
    + [T.StructField(name, T.DoubleType()) for _, name in MEASURE_ALIASES[3:]]
    + [T.StructField("harm_file_prefix", T.StringType())]
)
HARMONIZED_COLUMNS = tuple(f.name for f in HARMONIZED_SCHEMA.fields)

# Measures summarized by the quality listing of harmonized visits.
QC_MEASURES = (
    "harm_age", "harm_bmi", "harm_ahi_hp4u_aasm15", "harm_ahi_hp3u", "harm_tst_f1",
    "harm_bp_diastolic", "harm_bp_systolic", "harm_ttleffsp_f1", "harm_ttllatsp_f1",
    "harm_ttlprdsp_s1sr", "harm_waso_f1", "harm_pctdursp_s1", "harm_pctdursp_s2",
    "harm_pctdursp_s3", "harm_pctdursp_sr",
)
QC_CATEGORIES = (
    "harm_age_gt89", "harm_sex", "harm_race", "harm_current_smoker", "harm_ever_smoker",
)

# Sleep study measures of the visit extract summarized by summarize_numeric.
SLEEP_STUDY_MEASURES = (
    "ahi", "ahi3", "tst", "se", "sleep_latency", "rem_latency", "waso",
    "pcttststagen1", "pcttststagen2", "pcttststage34", "pcttstrem",
    "mean_desat_dur", "ptstl90", "avgo2sattst", "minsao2tst",
)
# Categorical visit columns of the frequency listing.
VISIT_CATEGORIES = ("sex", "race", "smoke", "smoke_curr", "nondrinker")
# Exported decimals of visit measures: 2 for these, 9 for bmi.
TWO_DECIMAL_MEASURES = (
    "age", "sbp_mean", "dbp_mean", "ahi", "ahi3", "tst", "se", "sleep_latency",
    "rem_latency", "waso", "pcttststagen1", "pcttststagen2", "pcttststage34",
    "pcttstrem", "mean_desat_dur", "ptstl90", "avgo2sattst", "minsao2tst",
)
BMI_DECIMALS = 9

# Year columns typed as free text in the visit extract.
FREE_TEXT_YEARS = ("apnea_year", "apnea_treatment_year", "reproductive_surg_year")
# Nap-test diary clock columns: names starting with bedtime or waketime.
DIARY_CLOCK_PATTERN = r"^(bedtime|waketime)"

# Scored sleep stages; anything else counts as time in bed only.
SLEEP_STAGES = ("N1", "N2", "N3", "R")
SCORED_STAGES = ("W",) + SLEEP_STAGES
EPOCH_MINUTES = 0.5

# Declared types of the data dictionary.
DICTIONARY_TYPES = ("numeric", "integer", "choices", "time", "text", "identifier", "date")
VARIABLE_ID_PATTERN = r"^[a-z][a-z0-9_]*\z"
DOMAIN_NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_]*\z"

# Release files, in build order: dataset label and what it holds.
RELEASE_DATASETS = ("dataset", "mslt-dataset", "mailed-survey-dataset", "harmonized-dataset")
