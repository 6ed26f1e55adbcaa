"""The data dictionary as tables.

A dictionary is a set of JSON documents keyed by path: `variables/<folder>/
<id>.json` (one object per column), `domains/<id>.json` (an ordered list of
code options) and `forms/<id>.json` (one object per questionnaire).  They
arrive as a (path, body) table, or as a folder of files read with
`read_dictionary_files`.  Bodies are parsed once into Spark's VARIANT type,
so field types can be checked (`schema_of_variant`) as well as extracted,
and a body that is not valid JSON parses to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.dedupe import first_per_key


def read_dictionary_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, body) rows of every .json file under a dictionary folder."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    prefix = root.rstrip("/").split("://")[-1].removeprefix("file:") + "/"
    # File paths are URIs: decode them (keeping a literal '+'), then keep the
    # part below the dictionary folder.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    rel = F.substring_index(path, prefix, -1)
    return files.select(rel.alias("path"), F.col("value").alias("body"))


def file_name(path: Column) -> Column:
    """The file name without its .json suffix."""
    return F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.json$", "")


def kind(path: Column) -> Column:
    return F.regexp_extract(path, r"^(variables|domains|forms)/", 1)


def parse(files: DataFrame) -> DataFrame:
    """Add kind, file name and the parsed body `doc` (NULL when invalid JSON).

    An object that repeats a key is valid JSON; the last value counts, as the
    session is told here.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value.  The body is therefore put into a list in front of its own
    # digest, which is found there only if the body is one value with nothing after it.
    digest = F.sha2("body", 256)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), digest, F.lit('"]')))
    whole = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 2) & (F.try_variant_get(listed, "$[1]", "string") == digest)
    return files.select("path", "body", F.nullif(kind(F.col("path")), F.lit("")).alias("kind"),
                        file_name(F.col("path")).alias("file_name"),
                        F.when(whole, F.try_variant_get(listed, "$[0]", "variant")).alias("doc"))


def json_type(doc: Column, path: str = "$") -> Column:
    """Top-level JSON type of a field: OBJECT, ARRAY, STRING, BIGINT ...;
    NULL when the field is absent, VOID when it is JSON null."""
    v = doc if path == "$" else F.try_variant_get(doc, path, "variant")
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(doc: Column) -> Column:
    return json_type(doc) == "OBJECT"


def text_field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "string")


def variables(parsed: DataFrame) -> DataFrame:
    """One row per variables/ file whose body is a JSON object."""
    d = F.col("doc")
    v = parsed.filter((F.col("kind") == "variables") & is_object(d))
    folder = F.regexp_extract(F.col("path"), r"^variables/(.*)/[^/]*$", 1)
    return v.select(
        "path", folder.alias("folder"),
        *[text_field(d, n).alias(n) for n in
          ("id", "display_name", "description", "type", "domain", "units", "calculation")],
        F.try_variant_get(d, "$.labels", "array<string>").alias("labels"),
        F.try_variant_get(d, "$.forms", "array<string>").alias("forms"),
        F.try_variant_get(d, "$.commonly_used", "boolean").alias("commonly_used"),
    )


def domain_options(parsed: DataFrame) -> DataFrame:
    """One row per option of each domains/ file whose body is a JSON list,
    in list order: (path, domain, position, value, display_name, description)."""
    d = parsed.filter((F.col("kind") == "domains") & (json_type(F.col("doc")) == "ARRAY"))
    items = d.select("path", F.col("file_name").alias("domain"), "body",
                     F.size(F.try_variant_get(F.col("doc"), "$", "array<variant>")).alias("n"),
                     F.posexplode(F.try_variant_get(F.col("doc"), "$", "array<variant>")).alias("pos", "item"))
    # A number keeps the digits it is written with (1.50), which parsing does not: they are
    # taken from the text, where every option has a value.
    texts = F.regexp_extract_all("body", F.lit(r'"value"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)'), 1)
    written = F.when(F.size(texts) == F.col("n"), F.get(texts, F.col("pos")))
    is_number = F.schema_of_variant(F.try_variant_get(F.col("item"), "$.value", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    value = F.coalesce(F.when(is_number, written), text_field(F.col("item"), "value"))
    return items.select(
        "path", "domain", (F.col("pos") + 1).cast("int").alias("position"), value.alias("value"),
        *[text_field(F.col("item"), n).alias(n) for n in ("display_name", "description")])


def forms(parsed: DataFrame) -> DataFrame:
    """One row per forms/ file whose body is a JSON object."""
    d = F.col("doc")
    f = parsed.filter((F.col("kind") == "forms") & is_object(d))
    return f.select("path", F.col("file_name").alias("file_id"),
                    *[text_field(d, n).alias(n) for n in ("id", "display_name", "code_book")])


def first_per_id(variable_rows: DataFrame) -> DataFrame:
    """For an id documented in several files, the file with the smallest path."""
    return first_per_key(variable_rows.filter(F.col("id").isNotNull()), ["id"], [F.col("path").asc()])


def domain_files(parsed: DataFrame) -> DataFrame:
    """One row per domain name matched without case: `domain_key`, the file
    that counts (the smallest path of those that parse as a list, if any does)
    and how many options it lists (NULL when it does not parse as a list)."""
    d = parsed.filter(F.col("kind") == "domains").select(
        F.lower("file_name").alias("domain_key"), "path",
        F.when(json_type(F.col("doc")) == "ARRAY",
               F.size(F.try_variant_get(F.col("doc"), "$", "array<variant>"))).alias("n_options"))
    return d.groupBy("domain_key").agg(F.min_by(F.struct("path", "n_options"), F.struct(F.col("n_options").isNull(), F.col("path"))).alias("f")).select(
        "domain_key", F.col("f.path").alias("path"), F.col("f.n_options").cast("int").alias("n_options"))


def readable_domains(parsed: DataFrame) -> DataFrame:
    """`domain_key` and path of every domain whose file parses as a list, an empty one included."""
    return domain_files(parsed).filter("n_options is not null").select("domain_key", "path")


def domain_lookup(parsed: DataFrame) -> DataFrame:
    """Options keyed by the domain name without case, from the file that counts for it."""
    return domain_options(parsed).join(readable_domains(parsed), "path").select(
        "domain_key", "domain", "position", "value", "display_name")
