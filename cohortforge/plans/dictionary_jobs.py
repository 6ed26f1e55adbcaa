"""Dictionary jobs: the dictionary as tables, its lint checks, the schema it
declares, and the visit extract checked against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.operators import checks as Q
from cohortforge.operators.nearest import nearest_names
from cohortforge.session import new_run_dir
from cohortforge.sources import dictionary as D
from cohortforge.sources.release import write_csv
from cohortforge.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return D.parse(read_table(spark, root, "dict_files"))


def dictionary_variables(spark: SparkSession, root: str) -> DataFrame:
    """One row per parsed variable file with its folder and fields."""
    return D.variables(_parsed(spark, root))


def dictionary_options(spark: SparkSession, root: str) -> DataFrame:
    """Ordered option rows of every parsed domain file."""
    return D.domain_options(_parsed(spark, root)).drop("path")


def dictionary_forms(spark: SparkSession, root: str) -> DataFrame:
    return D.forms(_parsed(spark, root))


def json_problems(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_json(_parsed(spark, root))


def identifier_pattern_problems(spark: SparkSession, root: str) -> DataFrame:
    p = _parsed(spark, root)
    return Q.check_pattern(D.variables(p), D.forms(p), p)


def id_path_mismatches(spark: SparkSession, root: str) -> DataFrame:
    p = _parsed(spark, root)
    return Q.check_key_matches_path(D.variables(p), D.forms(p))


def choices_without_domain(spark: SparkSession, root: str) -> DataFrame:
    v = D.variables(_parsed(spark, root))
    return Q.check_required_if(v, F.col("type") == "choices", "domain", "domain_specified", ["path", "id"])


def disallowed_types(spark: SparkSession, root: str) -> DataFrame:
    v = D.variables(_parsed(spark, root))
    return Q.check_allowed_values(v, "type", study.DICTIONARY_TYPES, ["path", "id"])


def size_problems(spark: SparkSession, root: str, max_length: int = 255, min_labels: int = 2) -> DataFrame:
    return Q.check_size(D.variables(_parsed(spark, root)), max_length, min_labels)


def repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys used more than once, in the dictionary and in the cohort tables."""
    p = _parsed(spark, root)
    v, f = D.variables(p), D.forms(p)
    domains = p.filter(F.col("kind") == "domains").select(F.lower("file_name").alias("name"))
    parts = [
        Q.check_unique(v.filter(F.col("id").isNotNull()), ["id"], "variable_unique"),
        Q.check_unique(f.filter(F.col("id").isNotNull()), ["id"], "form_unique"),
        Q.check_unique(domains, ["name"], "domain_unique"),
        Q.check_unique(read_table(spark, root, "covariates"), list(study.VISIT_KEYS), "covariate_key"),
        Q.check_unique(read_table(spark, root, "mailed_survey"), ["subject_id"], "survey_key"),
        Q.check_unique(read_table(spark, root, "recordings"), ["recording_id"], "recording_key"),
        Q.check_unique(read_table(spark, root, "resp_events"), ["event_id"], "event_key"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _missing_names(parsed: DataFrame) -> DataFrame:
    """Domains and forms that variables refer to but that have no file."""
    v = D.variables(parsed)
    names = lambda kind: parsed.filter(F.col("kind") == kind).select(F.col("file_name").alias("name"))
    return Q.check_references(v.filter(F.col("domain").isNotNull()), ["domain"], names("domains"), ["name"], "domain_exists").unionByName(
        Q.check_references(v.select(F.explode("forms").alias("form")), ["form"], names("forms"), ["name"], "form_exists"))


def suggested_references(spark: SparkSession, root: str) -> DataFrame:
    """The existing name closest to each missing domain or form."""
    p = _parsed(spark, root)
    orphans = _missing_names(p)
    rule = F.when(F.col("kind") == "domains", "domain_exists").when(F.col("kind") == "forms", "form_exists")
    existing = p.select(rule.alias("kind"), F.col("file_name").alias("name")).filter("kind is not null").distinct()
    closest = nearest_names(orphans.select(F.col("rule").alias("kind"), F.col("value").alias("missing")), existing)
    return orphans.join(closest.withColumnsRenamed({"kind": "rule", "missing": "value"}), ["rule", "value"], "left").select(
        "rule", "value", "n", "suggestion", "distance")


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References with no parent: dictionary domains and forms, and recordings,
    epochs and events that point at missing visits or recordings."""
    recs = read_table(spark, root, "recordings")
    parts = [
        _missing_names(_parsed(spark, root)),
        Q.check_references(recs, list(study.VISIT_KEYS), read_table(spark, root, "visits"),
                           list(study.VISIT_KEYS), "recording_visit"),
        Q.check_references(read_table(spark, root, "sleep_epochs"), ["recording_id"], recs, ["recording_id"],
                           "epoch_recording"),
        Q.check_references(read_table(spark, root, "resp_events"), ["recording_id"], recs, ["recording_id"],
                           "event_recording"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """The Spark type each documented variable declares (first file per id).

    A choices variable is an integer column when its domain file (matched
    without case) lists at least one option and every option value is
    integer text; otherwise, or without a readable domain, it is text.
    """
    p = _parsed(spark, root)
    v = D.first_per_id(D.variables(p))
    files = D.domain_files(p)
    opts = D.domain_options(p).join(files.select("path", "domain_key"), "path")
    per_domain = opts.groupBy("domain_key").agg(
        F.bool_and(F.coalesce(F.col("value").rlike(r"^-?[0-9]+\z"), F.lit(False))).alias("all_int"))
    j = (v.join(files.select("domain_key"), F.lower(v["domain"]) == files["domain_key"], "left")
         .join(per_domain.withColumnRenamed("domain_key", "opts_key"), F.col("domain_key") == F.col("opts_key"),
               "left"))
    t = F.col("type")
    found = F.col("domain_key").isNotNull()
    spark_type = (F.when(t == "numeric", "double")
                  .when((t == "integer") & (F.col("id") == "age"), "double")
                  .when(t == "integer", "int").when(t == "identifier", "bigint").when(t == "time", "int")
                  .when(t == "text", "string").when(t == "date", "date")
                  .when(t == "choices", F.when(F.coalesce(F.col("all_int"), F.lit(False)), "int").otherwise("string")))
    return j.select("id", "type", spark_type.alias("spark_type"),
                    F.when(t == "choices", found).alias("domain_found"))


def codebook_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Flatten the dictionary into codebook tables and write them as CSV.

    Writes variables (one row per variable file), domains (one row per
    option, in file order) and forms; returns the variables table.
    """
    p = _parsed(spark, root)
    v = D.variables(p)
    opts = D.domain_options(p)
    files = D.domain_files(p)
    j = v.join(files.select("domain_key", "n_options"), F.lower(v["domain"]) == files["domain_key"], "left")
    table = j.select(
        "path", "folder", "id", "display_name", "description", "type", "units", "domain", "calculation",
        F.array_join("labels", ";").alias("labels"), F.array_join("forms", ";").alias("forms"), "commonly_used",
        F.when(F.col("type") == "choices", F.col("n_options")).alias("n_options"))
    out_root = out_root or new_run_dir(spark, "codebook")
    write_csv(table, f"{out_root}/variables.csv")
    write_csv(opts.orderBy("domain", "position"), f"{out_root}/domains.csv")
    write_csv(D.forms(p), f"{out_root}/forms.csv")
    return table


def documented_columns(spark: SparkSession, root: str, columns: list[str]) -> tuple[dict, DataFrame]:
    """Declared type of the given columns and whether their domain can be read,
    and a table (column, value) of its options.

    The first file per id counts and domains are matched without case.  One row
    per column is brought to the driver; the options, however many, stay a table.
    """
    p = _parsed(spark, root)
    v = D.first_per_id(D.variables(p)).filter(F.col("id").isin(*columns))
    meta = v.select(F.col("id").alias("column"), "type", F.lower("domain").alias("domain_key"))
    values = D.domain_lookup(p).filter("value is not null").select("domain_key", "value").distinct()
    types = meta.join(D.readable_domains(p).select("domain_key", F.lit(True).alias("found")), "domain_key", "left")
    return ({r["column"]: (r["type"], bool(r["found"])) for r in types.collect()},
            meta.join(values, "domain_key").select("column", "value"))


def visits_against_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The visit extract checked against the dictionary."""
    visits = read_table(spark, root, "visits")
    return Q.check_against_dictionary(visits, *documented_columns(spark, root, visits.columns))


def decoded_visit_labels(spark: SparkSession, root: str) -> DataFrame:
    """Coded visit values with the display name of their domain option.

    Visits are turned into one row per coded column and joined to the labels by
    column and code; Spark broadcasts the labels when it finds them small.
    """
    visits = read_table(spark, root, "visits")
    p = _parsed(spark, root)
    v = D.first_per_id(D.variables(p)).filter(F.col("id").isin(*visits.columns) & F.col("domain").isNotNull())
    first = D.domain_lookup(p).groupBy("domain_key", "value").agg(F.min_by("display_name", "position").alias("label"))
    named = v.select(F.col("id").alias("column"), F.col("domain").alias("domain_name"), F.lower("domain").alias("domain_key"))
    coded = named.join(D.readable_domains(p), "domain_key")
    types = {f.name: f.dataType for f in visits.schema.fields}
    pairs = []
    for r in coded.orderBy("column").collect():         # at most one row per visit column
        raw = F.col(r["column"])
        if types[r["column"]].typeName() in ("double", "float"):
            raw = F.nanvl(raw, F.lit(None))
        code = F.nullif(Q.value_text(raw, types[r["column"]]), F.lit(""))
        pairs.append(F.struct(F.lit(r["column"]).alias("column"), F.lit(r["domain_name"]).alias("domain"), code.alias("code")))
    none = F.array().cast("array<struct<column:string,domain:string,code:string>>")
    codes = visits.select("row_ord", F.inline(F.array(*pairs) if pairs else none))
    labels = named.join(first, "domain_key").select("column", F.col("value").alias("code"), "label")
    return codes.join(labels, ["column", "code"], "left").select("row_ord", "column", "domain", "code", "label")
