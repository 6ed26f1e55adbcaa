"""Data-quality checks that return their violations as rows.

Each check is a filter, an anti-join or a grouped count over a table of any
size; a clean table gives an empty result.  The dictionary checks run over
the parsed dictionary (`cohortforge.sources.dictionary.parse`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge import study
from cohortforge.operators.clean import NUMBER_TEXT
from cohortforge.sources.dictionary import json_type


def check_json(parsed: DataFrame) -> DataFrame:
    """(path, rule): 'json' for bodies that are not valid JSON; 'shape' for
    parsed bodies of the wrong shape for their kind."""
    d = F.col("doc")
    is_obj = json_type(d) == "OBJECT"
    str_id = json_type(d, "$.id") == "STRING"
    var_ok = is_obj & str_id & (json_type(d, "$.display_name") == "STRING") & (json_type(d, "$.type") == "STRING")
    form_ok = is_obj & str_id
    items = F.try_variant_get(d, "$", "array<variant>")
    item_ok = F.forall(items, lambda x: (json_type(x) == "OBJECT")
                       & (json_type(x, "$.value") == "STRING")
                       & (json_type(x, "$.display_name") == "STRING"))
    dom_ok = (json_type(d) == "ARRAY") & F.coalesce(item_ok, F.lit(False))
    k = F.col("kind")
    shape_ok = (F.when(k == "variables", var_ok).when(k == "forms", form_ok)
                .when(k == "domains", dom_ok).otherwise(F.lit(True)))
    rule = F.when(d.isNull(), F.lit("json")).when(~F.coalesce(shape_ok, F.lit(False)), F.lit("shape"))
    return parsed.select("path", rule.alias("rule")).filter(F.col("rule").isNotNull())


def check_pattern(variables: DataFrame, form_rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """(path, rule, value) for identifiers that break their naming pattern."""
    v = variables.filter(~F.col("id").rlike(study.VARIABLE_ID_PATTERN)).select(
        "path", F.lit("variable_name_format").alias("rule"), F.col("id").alias("value"))
    f = form_rows.filter(~F.col("id").rlike(study.VARIABLE_ID_PATTERN)).select(
        "path", F.lit("form_name_format").alias("rule"), F.col("id").alias("value"))
    d = parsed.filter((F.col("kind") == "domains") & F.col("doc").isNotNull()
                      & ~F.col("file_name").rlike(study.DOMAIN_NAME_PATTERN)).select(
        "path", F.lit("domain_name_format").alias("rule"), F.col("file_name").alias("value"))
    return v.unionByName(f).unionByName(d)


def check_key_matches_path(variables: DataFrame, form_rows: DataFrame) -> DataFrame:
    """(path, rule, id) for files whose id is not exactly their file name."""
    def mismatched(df, rule):
        name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.json$", "")
        return df.filter(~F.col("id").eqNullSafe(name)).select("path", F.lit(rule).alias("rule"), "id")
    return mismatched(variables, "variable_name_match").unionByName(mismatched(form_rows, "form_name_match"))


def check_required_if(df: DataFrame, when: Column, column: str, rule: str, keep: Sequence[str]) -> DataFrame:
    """Rows where `when` holds but `column` is NULL or ''."""
    missing = F.col(column).isNull() | (F.col(column).cast("string") == "")
    return df.filter(when & missing).select(*keep, F.lit(rule).alias("rule"))


def check_allowed_values(df: DataFrame, column: str, allowed: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows whose `column` is not one of `allowed` (NULL counts as not allowed)."""
    ok = F.coalesce(F.col(column).isin(*allowed), F.lit(False))
    return df.filter(~ok).select(*keep, F.col(column).alias("value"))


def check_size(variables: DataFrame, max_length: int = 255, min_labels: int = 2) -> DataFrame:
    """(path, rule, size): display names longer than `max_length` characters,
    and numeric or integer variables with fewer than `min_labels` labels."""
    n = F.char_length(F.col("display_name"))
    long_names = variables.filter(n > max_length).select(
        "path", F.lit("display_length").alias("rule"), n.cast("int").alias("size"))
    count = F.coalesce(F.size(F.col("labels")), F.lit(0))
    count = F.when(F.col("labels").isNull(), F.lit(0)).otherwise(count)
    few = variables.filter(F.col("type").isin("numeric", "integer") & (count < min_labels)).select(
        "path", F.lit("label_count").alias("rule"), count.cast("int").alias("size"))
    return long_names.unionByName(few)


def check_unique(df: DataFrame, keys: Sequence[str], check: str) -> DataFrame:
    """(check, key, n) for keys used by more than one row (NULL equal to NULL);
    a composite key is written 'a/b', NULL as 'null'."""
    text = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .select(F.lit(check).alias("check"), text.alias("key"), "n"))


def check_references(child: DataFrame, columns: Sequence[str], parent: DataFrame,
                     parent_columns: Sequence[str], rule: str) -> DataFrame:
    """(rule, value, n) for distinct child references with no parent row,
    matched null-safely; n counts the referencing rows."""
    counts = child.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    p = parent.select(*[F.col(pc).alias(f"__p{i}") for i, pc in enumerate(parent_columns)]).distinct()
    cond = None
    for i, c in enumerate(columns):
        e = F.col(c).eqNullSafe(F.col(f"__p{i}"))
        cond = e if cond is None else cond & e
    orphans = counts.join(p, cond, "left_anti")
    text = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])
    return orphans.select(F.lit(rule).alias("rule"), text.alias("value"), "n")


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: whole doubles as integer digits, others as cast."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def check_against_dictionary(df: DataFrame, documented: dict[str, tuple[str, bool]], options: DataFrame) -> DataFrame:
    """(rule, column, value, n) of a table checked against its dictionary.

    `documented` maps a column name to (declared type, whether its domain
    can be read); `options` holds the domain's values as (column, value).  undocumented: a column with no variable (value NULL,
    n 0).  uncastable: a value of a numeric or integer variable that does not
    read as a decimal number once surrounding spaces are trimmed (as in
    `coerce_types`), or is not whole for an integer.  out_of_domain: a value
    of a choices variable that is no option of its domain.  Each row is
    classified in place and its violations and codes are counted before the
    shuffle; only distinct codes are looked up among the options.
    """
    violations = []
    undocumented = []
    for f in df.schema.fields:
        meta = documented.get(f.name)
        if meta is None:
            undocumented.append(f.name)
            continue
        dtype, has_domain = meta
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast("double"))
        text = value_text(c, f.dataType)
        rule = None
        if dtype in ("numeric", "integer"):
            if isinstance(f.dataType, T.StringType):
                reads = F.trim(c).rlike(NUMBER_TEXT)
                number = F.trim(c).try_cast("double")
                whole = number == F.floor(number)
            elif isinstance(f.dataType, T.NumericType):
                reads = F.lit(True)
                whole = c == F.floor(c)
            else:
                reads, whole = F.lit(False), F.lit(False)
            bad = ~reads | (~whole if dtype == "integer" else F.lit(False))
            rule = F.when(c.isNotNull() & bad, F.lit("uncastable"))
        elif dtype == "choices" and has_domain:
            rule = F.when(c.isNotNull(), F.lit("out_of_domain"))
        if rule is not None:
            violations.append(F.when(rule.isNotNull(), F.struct(rule.alias("rule"), F.lit(f.name).alias("column"),
                                                              text.alias("value"))))
    spark = df.sparkSession
    schema = "rule string, column string, value string, n bigint"
    out = spark.createDataFrame([("undocumented", c, None, 0) for c in undocumented], schema)
    if violations:
        found = (df.select(F.explode(F.array_compact(F.array(*violations))).alias("v")).select("v.*")
                 .groupBy("rule", "column", "value").agg(F.count(F.lit(1)).alias("n")))
        known = options.withColumn("rule", F.lit("out_of_domain"))
        out = out.unionByName(found.join(known, ["rule", "column", "value"], "left_anti"))
    return out
