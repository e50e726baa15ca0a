"""Landed FHIR bundle documents: file acceptance, decoding, validation and unnesting.

The input is a file table (path, modified_at, content) with one row per landed
file. Only files named like a bundle in the landing folder are ingested. For
listing and validation only the top level is decoded; for ingestion each
document is decoded once straight into typed resources, which are unnested
into one row per entry. `resources_by_type` keeps each resource as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow import schemas as S
from cohortflow import vocabulary as V

# JSON reader options: NaN and Infinity are numbers; single quotes are not JSON.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": S.CORRUPT_FIELD,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}

RESOURCE_TYPES = tuple(V.RESOURCE_TABLES)


def read_bundle_directory(spark: SparkSession, directory: str, prefix: str = V.LANDING_PREFIX) -> DataFrame:
    """A landed-file table (path, modified_at, content) from a folder of `*.json` files, not recursive.

    Each file becomes one row, named `<prefix><file name>` so that the
    acceptance rule applies unchanged. Files are read whole (a document cannot
    be split), so at scale file listing and per-file tasks dominate: ingest
    once and work from the staged tables.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
           .option("recursiveFileLookup", "false").load(directory))
    name = F.regexp_extract(F.col("path"), "([^/]*)$", 1)
    return raw.select(
        F.concat(F.lit(prefix), name).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def accepted_file(path: Column, prefix: str = V.LANDING_PREFIX) -> Column:
    """True for '<prefix><name>' where the name has no '/', ends in '.json' and starts with neither '_' nor '.'.

    The suffix test is case-sensitive, so '.JSON', '.txt', '.json.part' and
    anything under a subfolder such as 'archive/' are not ingested.
    """
    return F.coalesce(path.rlike("^\\Q" + prefix + "\\E[^/_.][^/]*\\.json\\z"), F.lit(False))


def decode_whole(content: Column, schema: T.StructType | T.StringType) -> Column:
    """The content decoded as the only element of a list, to be read with `whole_value` and `is_whole`.

    A JSON reader stops after the first value; inside a list, anything that follows it is an error or a second
    element. An empty list comes after that list, so that content which closes the list itself and opens another one
    is told from a value.
    """
    if isinstance(schema, T.StructType):
        schema = T.StructType([f for f in schema if f.name != S.CORRUPT_FIELD])
    listed = T.StructType([T.StructField("values", T.ArrayType(T.ArrayType(schema))), T.StructField(S.CORRUPT_FIELD, T.StringType())])
    return F.from_json(F.concat(F.lit('{"values":[['), content, F.lit("\n],[]]}")), listed, JSON_OPTIONS)


def is_whole(decoded: Column) -> Column:
    """True when the content was exactly one value of the schema's shape."""
    values = decoded.getField("values")
    one = decoded.getField(S.CORRUPT_FIELD).isNull() & (F.size(values) == 2) & (F.size(F.get(values, 0)) == 1) & (F.size(F.get(values, 1)) == 0)
    return F.coalesce(one, F.lit(False))


def whole_value(decoded: Column) -> Column:
    return F.get(F.get(decoded.getField("values"), 0), 0)


def is_json(content: Column) -> Column:
    """True when the content is one JSON value of any kind and nothing else."""
    return is_whole(decode_whole(content, T.StringType()))


def decode(files: DataFrame) -> DataFrame:
    """Add `doc` (the decoded top level) and `valid_json` to a file table.

    A document is valid when it decodes as a JSON object, or failing that, when
    it is some other well-formed JSON value (an array, a string...). The second,
    costlier test only runs for documents the first one rejects.
    """
    decoded = files.withColumn("_decoded", decode_whole(F.col("content"), S.SCAN_DOCUMENT))
    valid = F.when(is_whole(F.col("_decoded")), F.lit(True)).otherwise(is_json(F.col("content")))
    return decoded.withColumns({"doc": whole_value(F.col("_decoded")), "valid_json": valid}).drop("_decoded")


def _fail_unless_valid(value: Column, prefix: str) -> Column:
    """`value` for a valid document; fails the job, naming the file, for an accepted invalid one.

    The acceptance test is repeated inside the guard: the optimizer may
    evaluate this expression before the row-level acceptance filter.
    """
    message = F.concat(F.lit("accepted landing file is not valid JSON: "), F.col("path"))
    invalid_accepted = ~F.col("valid_json") & accepted_file(F.col("path"), prefix)
    return F.when(invalid_accepted, F.raise_error(message)).when(F.col("valid_json"), value)


def _accepted(files: DataFrame, prefix: str) -> DataFrame:
    return files.select("path", "modified_at", "content").filter(accepted_file(F.col("path"), prefix))


def bundle_scan(files: DataFrame, prefix: str = V.LANDING_PREFIX) -> DataFrame:
    """One row per accepted file: path, modified_at, bundle_type, entry_count (0 without entries).

    The job fails if an accepted file is not valid JSON.
    """
    decoded = decode(_accepted(files, prefix))
    doc = F.col("doc")
    is_bundle = doc.getField("resourceType") == F.lit("Bundle")
    count = F.coalesce(F.size(doc.getField("entry")), F.lit(0)).cast("bigint")
    return decoded.select(
        "path",
        "modified_at",
        F.when(is_bundle, doc.getField("type")).alias("bundle_type"),
        _fail_unless_valid(count, prefix).alias("entry_count"),
    )


def bundle_validation(files: DataFrame, prefix: str = V.LANDING_PREFIX) -> DataFrame:
    """Check every landed file: name rule, JSON validity, bundle shape; give a status and a reason.

    status/reason: 'ignored'/'name', 'rejected'/'invalid_json', 'rejected'/'not_bundle',
    'rejected'/'no_entry', or 'accepted' with a NULL reason.
    """
    decoded = decode(files.select("path", "content"))
    doc = F.col("doc")
    name_ok = accepted_file(F.col("path"), prefix)
    is_bundle = F.coalesce(doc.getField("resourceType") == F.lit("Bundle"), F.lit(False))
    # A broken document has no entry list, whatever a partial decode recovered.
    has_list = F.col("valid_json") & doc.getField("entry").isNotNull()
    n_entries = F.when(has_list, F.size(doc.getField("entry"))).cast("bigint")
    status_reason = (
        F.when(~name_ok, F.struct(F.lit("ignored").alias("s"), F.lit("name").alias("r")))
        .when(~F.col("valid_json"), F.struct(F.lit("rejected").alias("s"), F.lit("invalid_json").alias("r")))
        .when(~is_bundle, F.struct(F.lit("rejected").alias("s"), F.lit("not_bundle").alias("r")))
        .when(F.coalesce(n_entries, F.lit(0)) == 0, F.struct(F.lit("rejected").alias("s"), F.lit("no_entry").alias("r")))
        .otherwise(F.struct(F.lit("accepted").alias("s"), F.lit(None).cast("string").alias("r")))
    )
    return decoded.select(
        "path",
        name_ok.alias("name_ok"),
        F.col("valid_json"),
        status_reason.alias("sr"),
        n_entries.alias("n_entries"),
    ).select(
        "path", "name_ok", "valid_json",
        F.col("sr.s").alias("status"), F.col("sr.r").alias("reason"), "n_entries",
    )


# A private-use character that marks a number written as NaN or Infinity while its text is re-encoded.
_NUMBER_MARK = "\ue000"


def _mark_non_numeric(content: Column) -> Column:
    """NaN and Infinity outside of strings, which re-encoding would turn into strings, as marked strings.

    Only documents that hold such a word are taken apart, into strings, words and what lies between.
    """
    parts = F.regexp_extract_all(content, F.lit(r'"(?:[^"\\]|\\.)*+"|-?(?:NaN|Infinity)|[^"NI-]+|.'), F.lit(0))
    marked = F.transform(parts, lambda p: F.when(
        p.isin("NaN", "Infinity", "-Infinity"), F.concat(F.lit('"' + _NUMBER_MARK), p, F.lit('"'))).otherwise(p))
    return F.when(content.rlike("NaN|Infinity"), F.array_join(marked, "")).otherwise(content)


def _restore_non_numeric(json_text: Column) -> Column:
    return F.regexp_replace(json_text, f'"{_NUMBER_MARK}(NaN|-?Infinity)"', "$1")


def _typed_resources(typed: Column, prefix: str) -> Column:
    """Array of typed resources of a document, decoding it once in the common case.

    `typed` is the document decoded straight into typed resources (computed
    once, in its own column). Only when that failed (a field of another shape
    somewhere, or broken JSON) is the document decoded again with each
    resource kept as text, and each resource decoded on its own, so one odd
    resource cannot spoil its neighbours. A document that is not valid JSON at
    all fails the job when its file is accepted.
    """
    loose = decode_whole(F.col("content"), S.BUNDLE_DOCUMENT)
    per_resource = F.transform(
        whole_value(loose).getField("entry").getField("resource"),
        lambda text: F.from_json(text, S.RESOURCE, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}),
    )
    message = F.concat(F.lit("accepted landing file is not valid JSON: "), F.col("path"))
    broken = ~is_json(F.col("content")) & accepted_file(F.col("path"), prefix)
    return (
        F.when(is_whole(typed), whole_value(typed).getField("entry").getField("resource"))
        .when(is_whole(loose), per_resource)
        .when(broken, F.raise_error(message))
    )


def entries(files: DataFrame, prefix: str = V.LANDING_PREFIX) -> DataFrame:
    """Every entry holding a resource: source_file, modified_at, entry_index, r (the typed resource).

    Types other than the four flattened ones are kept here (`r.resourceType`
    tells them apart) so that per-file counts can report them.
    """
    typed = decode_whole(F.col("content"), S.TYPED_DOCUMENT)
    decoded = _accepted(files, prefix).select("path", "modified_at", "content", typed.alias("typed"))
    docs = decoded.select("path", "modified_at", _typed_resources(F.col("typed"), prefix).alias("resources"))
    # The outer form keeps the optimizer from inferring a size filter on the
    # decoded array, which would decode every document a second time.
    exploded = docs.select(
        F.col("path").alias("source_file"),
        "modified_at",
        F.posexplode_outer("resources").alias("entry_index", "r"),
    ).filter(F.col("r").isNotNull())
    return exploded.select("source_file", "modified_at", F.col("entry_index").cast("bigint").alias("entry_index"), "r")


def resources_by_type(files: DataFrame, prefix: str = V.LANDING_PREFIX) -> DataFrame:
    """One row per Patient, Condition, Observation or Encounter entry of the accepted files.

    Columns: source_file, entry_index, resource_type, resource_id, resource_json
    (the resource as JSON text). The job fails if an accepted file is not valid JSON.
    """
    decoded = _accepted(files, prefix).select(
        "path", "content", decode_whole(_mark_non_numeric(F.col("content")), S.BUNDLE_DOCUMENT).alias("decoded"))
    valid = is_whole(F.col("decoded")) | is_json(F.col("content"))
    docs = decoded.select("path", whole_value(F.col("decoded")).alias("doc"), valid.alias("valid_json"))
    texts = docs.select(
        F.col("path").alias("source_file"),
        F.posexplode_outer(_fail_unless_valid(F.col("doc").getField("entry").getField("resource"), prefix)).alias(
            "entry_index", "resource_text"),
    ).filter(F.col("resource_text").isNotNull())
    head = F.from_json("resource_text", "resourceType string, id string", {"allowNonNumericNumbers": "true"})
    return texts.select("source_file", "entry_index", "resource_text", head.alias("h")).filter(
        F.col("h.resourceType").isin(*RESOURCE_TYPES)
    ).select(
        "source_file",
        F.col("entry_index").cast("bigint").alias("entry_index"),
        F.col("h.resourceType").alias("resource_type"),
        F.col("h.id").alias("resource_id"),
        _restore_non_numeric(F.col("resource_text")).alias("resource_json"),
    )
