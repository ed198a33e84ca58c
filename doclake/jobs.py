"""Runnable jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds
``patent_archives.parquet`` (archive files as a binary scan returns them),
``bronze_documents.parquet`` (the bronze table of earlier loads) and
``manifest_lines.parquet`` (training lists, one row per line).  Jobs that write
layer tables use the session catalog (databases ``l_bronze`` and ``l_silver``)
and the shared working folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.operators import applicants as AP
from doclake.operators import archives as AR
from doclake.operators import documents as D
from doclake.operators import manifest as M
from doclake.operators import quality as Q
from doclake.operators import titles as TI
from doclake.operators import versions as V
from doclake.operators import words as W
from doclake.plans import bronze as B
from doclake.plans import export as E
from doclake.plans import incremental as INC
from doclake.plans import redelivery as R
from doclake.plans import silver as S
from doclake.sources import archives as A
from doclake.sources import tables


# -- inputs ----------------------------------------------------------------------------

def archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive files table (``path, modification_time, length, content``)."""
    return tables.read_table(spark, tables_dir, "patent_archives")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze table of earlier loads (``file_path, filename, xml_value``)."""
    return tables.read_table(spark, tables_dir, "bronze_documents")


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training lists, one row per line (``list_file, line_no, line``)."""
    return tables.read_table(spark, tables_dir, "manifest_lines")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bronze documents with the parsed ``doc`` struct."""
    return D.documents(bronze(spark, tables_dir))


def shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed documents as the view ``global_temp.documents``, for every session of the application."""
    return tables.publish_view(parsed(spark, tables_dir), "documents")


def publish_current_documents(spark: SparkSession, tables_dir: str) -> str:
    """Parse the current version of every document once and share the result; returns the view's name.

    Every session of the application reads it by that name, without parsing again.
    """
    latest = D.parse(V.latest_document_version(bronze(spark, tables_dir)).drop("versions"))
    found = latest.where("is_document").withColumn("applicants", D.applicants())
    tables.publish_view(tables.materialize(Q.qualify(found, keep=("applicants",))), "current_documents")
    return "global_temp.current_documents"


def current_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the current version of every document."""
    return Q.qualify(D.parse(V.latest_document_version(bronze(spark, tables_dir)).drop("versions")))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the bronze table, computed without writing."""
    return S.silver_rows(bronze(spark, tables_dir))


# -- bronze ------------------------------------------------------------------------------

def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand every archive into bronze rows and append them to ``l_bronze.raw_data``."""
    return B.ingest(spark, archives(spark, tables_dir))


def archive_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the archive files that lie in a folder and append their members to ``l_bronze.raw_data``."""
    return B.ingest_folder(spark, folder)


def large_archive_ingest(spark: SparkSession, file: str) -> DataFrame:
    """Append the members of one very large plain tar file to ``l_bronze.raw_data``, reading its parts side by side."""
    return B.ingest_large_archive(spark, file)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files with path, size and landing time; the bytes are not read."""
    return A.file_inventory(archives(spark, tables_dir))


def first_n_archives(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` archive files by path, to restrict a trial run before any bytes are read."""
    return A.first_n_archives(A.file_inventory(archives(spark, tables_dir)), n)


def archive_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that could not be read completely, with the members recovered before the failure."""
    return AR.archive_errors(archives(spark, tables_dir))


def undecodable_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members whose bytes are not valid UTF-8, to repair instead of failing a load."""
    rows = A.bronze_rows(A.expand_raw(archives(spark, tables_dir)), keep_path=True)
    return AR.undecodable_members(rows)


def archive_member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: compression, member counts by kind, bytes, undecodable members, failure."""
    return AR.member_profile(archives(spark, tables_dir))


def archive_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the delivery week named in each archive to its landing, flagging late ones."""
    return AR.delivery_lag(A.file_inventory(archives(spark, tables_dir)))


def pending_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files not yet present in the bronze table: the work list of the next load."""
    return AR.pending_archives(A.file_inventory(archives(spark, tables_dir)), bronze(spark, tables_dir))


def redelivered_archive_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load deliveries oldest first, then everything again: newest per name wins."""
    location = tables.new_work_dir(spark, "deliveries")
    files = archives(spark, tables_dir)
    B.upsert_deliveries(spark, files.where(~F.col("path").contains("/redelivered/")), location)
    B.upsert_deliveries(spark, files, location)
    return B.delivered_bronze(spark, location)


def redelivery_to_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry every archive, in the order in which they landed, through bronze, silver and the search export."""
    location = tables.new_work_dir(spark, "carried")
    R.carry_as_landed(spark, archives(spark, tables_dir), location)
    return R.read_export(spark, location).select("doc_id", "title", "abstract", "publication_year", "json")


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill all layers from the archives, then count every archive's members in each stored layer."""
    files = archives(spark, tables_dir)
    loaded = B.ingest(spark, files)
    S.write_silver(spark, loaded)
    folder = tables.warehouse_path(spark, "exports", "search")
    E.write_export(E.export_rows(spark.table(S.QUALIFIED_TABLE)), folder)
    return AR.reconcile(
        files, loaded, spark.table(S.QUALIFIED_TABLE), spark.table(S.REJECTED_TABLE), E.read_export(spark, folder)
    )


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the three input tables."""
    names = ("patent_archives", "bronze_documents", "manifest_lines")
    shapes = [tables.table_shape(n, tables.read_table(spark, tables_dir, n)) for n in names]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


# -- silver ------------------------------------------------------------------------------

def silver_qualify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and qualify bronze; write ``l_silver.qualified_data`` and ``rejected_data``."""
    return S.write_silver(spark, bronze(spark, tables_dir))


def silver_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional title rule and its quality flag, kept beside the language rule for comparison."""
    return Q.positional(parsed(spark, tables_dir))


def rejected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing the quality flag with their reason, written as the rejects table."""
    rows = S.write_silver(spark, bronze(spark, tables_dir))
    return Q.rejected(rows)


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each rejection reason, with the qualified count."""
    return Q.reason_counts(silver(spark, tables_dir))


def documents_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and qualified documents per publication year."""
    return Q.documents_per_year(silver(spark, tables_dir))


def qualified_rate_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of qualified documents per patent office region and publication year."""
    return Q.qualified_rate_by_region_year(silver(spark, tables_dir))


def title_language_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery week: documents whose English titles are all empty, and their share."""
    return Q.empty_english_titles_by_week(parsed(spark, tables_dir))


def qualify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality flag for each (abstract language, title language) pair, by tag membership."""
    return Q.qualify_languages(parsed(spark, tables_dir))


def xml_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct bronze row: corrupt flag and counts of titles, abstracts and grant dates."""
    return TI.xml_parse_summary(parsed(spark, tables_dir))


def document_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invention title with position, tag, attributes and text."""
    return TI.document_titles(parsed(spark, tables_dir))


def document_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per abstract with tag, paragraph count and joined text."""
    return TI.document_abstracts(parsed(spark, tables_dir))


def grant_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grant date text, its strict calendar reading and a missing/invalid/valid status."""
    return TI.grant_dates(parsed(spark, tables_dir))


def formula_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formula titles nested under description headings, with their positions."""
    return TI.formula_titles(parsed(spark, tables_dir))


def language_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and abstract language tags of each document, in document order."""
    return TI.language_lists(parsed(spark, tables_dir))


def title_abstract_language_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per (title tag, abstract tag) pair."""
    return TI.title_abstract_language_matrix(parsed(spark, tables_dir))


def title_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title in each requested language, wherever it stands, with the first title as fallback."""
    return TI.title_by_language(parsed(spark, tables_dir))


def titles_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the texts of its English titles as a list."""
    return TI.titles_filtered(parsed(spark, tables_dir))


def titles_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per title whose tag ends with ``en``."""
    return TI.titles_exploded(parsed(spark, tables_dir))


def title_nth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a fourth title, and that title."""
    return TI.title_nth(parsed(spark, tables_dir))


def title_if_abstract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first title, given only when the document has an English abstract."""
    return TI.title_if_abstract(parsed(spark, tables_dir))


def documents_with_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with at least one title, and how many."""
    return TI.documents_with_title(parsed(spark, tables_dir))


def language_match_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether some title tag equals, contains or ends with ``en``."""
    return TI.language_match_modes(parsed(spark, tables_dir))


# -- versions ----------------------------------------------------------------------------

def bronze_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated bronze rows and write them as ``l_bronze.deduplicated_data``."""
    table = f"{tables.BRONZE_DB}.deduplicated_data"
    tables.ensure_namespaces(spark, tables.BRONZE_DB)
    tables.overwrite_table(V.bronze_dedupe(bronze(spark, tables_dir)), table)
    return spark.table(table)


def latest_document_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each member name across reissues, with its version count."""
    return V.latest_document_version(bronze(spark, tables_dir))


def document_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each document with the deliveries between which it was current."""
    rows = V.delivered_versions(bronze(spark, tables_dir))
    parsed_rows = D.parse(rows.withColumn("digest", F.sha2("xml_value", 256)))
    return V.version_history(Q.qualify(parsed_rows, keep=("delivery", "digest")))


def applicant_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patent portfolio of each applicant, built from the shared view of the current documents."""
    return AP.portfolios(spark.newSession().table(publish_current_documents(spark, tables_dir)))


def member_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names that break the ``batch<k>/<CC><yyyy><MM><7 digits>.xml`` scheme."""
    return V.member_name_audit(bronze(spark, tables_dir))


def duplicate_member_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names that occur with different XML, to audit reissues and bad loads."""
    return V.duplicate_member_conflicts(bronze(spark, tables_dir))


def approx_documents_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct documents per region across repeated and reissued rows."""
    return V.approx_documents_per_region(bronze(spark, tables_dir))


# -- words -------------------------------------------------------------------------------

def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of qualified English abstracts, written as ``l_gold.word_frequencies``."""
    table = f"{tables.GOLD_DB}.word_frequencies"
    tables.ensure_namespaces(spark, tables.GOLD_DB)
    tables.overwrite_table(W.word_frequencies(silver(spark, tables_dir)), table)
    return spark.table(table)


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the English abstracts of qualified documents."""
    return W.top_k(W.word_frequencies(silver(spark, tables_dir)), k)


def abstract_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of the qualified English abstracts."""
    return W.abstract_tokens(silver(spark, tables_dir))


def content_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each qualified document's abstract words without stop words, order and repeats kept."""
    return W.content_words(silver(spark, tables_dir))


def word_frequencies_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all abstracts per language tag, stop words included."""
    return W.word_frequencies_by_language(TI.document_abstracts(parsed(spark, tables_dir)))


def top_words_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent non-stop words of qualified abstracts per region."""
    return W.top_words_by_region(silver(spark, tables_dir))


def word_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share, growth and first appearance of each abstract word by publication year."""
    return W.word_trends(current_silver(spark, tables_dir))


def title_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the selected titles of qualified documents."""
    return W.title_word_frequencies(silver(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualified abstracts containing each word, and its inverse document frequency."""
    return W.document_frequency(silver(spark, tables_dir))


def tfidf_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest tf-idf words of each qualified abstract."""
    return W.tfidf_keywords(silver(spark, tables_dir))


def exact_duplicate_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose English abstracts are identical after normalising case and space."""
    return W.exact_duplicate_abstracts(silver(spark, tables_dir))


def abstract_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstract length in words per language tag."""
    return W.abstract_length_stats(TI.document_abstracts(parsed(spark, tables_dir)))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct words in qualified abstracts, with the exact total."""
    return W.approx_distinct_words(silver(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent words from a bounded-memory frequent-items sketch."""
    return W.approx_top_words(silver(spark, tables_dir))


def approx_abstract_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of abstract length in words."""
    return W.approx_length_quantiles(silver(spark, tables_dir))


# -- export ------------------------------------------------------------------------------

def search_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the export folder with one JSON line per qualified document."""
    folder = tables.warehouse_path(spark, "exports", "search")
    rows = E.export_rows(silver(spark, tables_dir))
    E.write_export(rows, folder)
    return E.read_export(spark, folder)


def archives_to_search_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives -> bronze (append) -> silver tables -> export folder, in one run."""
    loaded = B.ingest(spark, archives(spark, tables_dir), load_id=uuid.uuid4().hex)
    silver_all = S.write_silver(spark, loaded)
    folder = tables.warehouse_path(spark, "exports", "search")
    E.write_export(E.export_rows(silver_all), folder)
    return E.read_export(spark, folder)


# -- manifest ----------------------------------------------------------------------------

def manifest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder, file, region and month of each training-list line, flagging bad months."""
    return M.profile(manifest(spark, tables_dir)).drop("line")


def manifest_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-list lines per month, unparsed months as one group."""
    return M.month_counts(M.profile(manifest(spark, tables_dir)))


def manifest_bad_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-list lines whose month does not parse, for correction."""
    return M.bad_dates(M.profile(manifest(spark, tables_dir)))


def manifest_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines listed more than once in the same training list."""
    return M.duplicate_lines(manifest(spark, tables_dir))


def conflicting_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents listed both as positive and negative examples of a topic."""
    return M.conflicting_labels(manifest(spark, tables_dir))


def topic_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training list: lines, blank lines, distinct lines and lines naming a known document."""
    return M.label_counts(manifest(spark, tables_dir), bronze(spark, tables_dir).select("filename"))


def manifest_unmatched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-list lines naming no document of the bronze table or the archives."""
    known = bronze(spark, tables_dir).select("filename").unionByName(
        A.member_names(archives(spark, tables_dir))
    )
    return M.unmatched_lines(manifest(spark, tables_dir), known)


def manifest_document_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows: list lines matched to the current version of each document."""
    lines = M.labelled(manifest(spark, tables_dir)).distinct()
    listed = lines.select(F.col("line").alias("filename")).distinct()
    # Only listed names enter the search for the current version, which moves whole documents.
    latest = V.latest_document_version(bronze(spark, tables_dir).join(listed, "filename", "left_semi"))
    docs = Q.qualify(D.parse(latest.select("file_path", "filename", "xml_value")))
    return lines.join(docs, lines["line"] == docs["filename"]).select(
        "topic", "label", "filename", "title", "abstract", "is_qualified"
    )


# -- incremental -------------------------------------------------------------------------

def silver_incremental_merge(spark: SparkSession, tables_dir: str, n_batches: int = 4) -> DataFrame:
    """Merge bronze into a silver state keyed by member name, one archive batch at a time."""
    location = tables.new_work_dir(spark, "silver_merge")
    for batch in INC.archive_batches(bronze(spark, tables_dir), n_batches):
        INC.merge_silver_batch(spark, batch, location)
    return INC.read_silver(spark, location)


def search_export_incremental(spark: SparkSession, tables_dir: str, n_batches: int = 4) -> DataFrame:
    """The search export kept current by per-merge upsert and delete actions."""
    location = tables.new_work_dir(spark, "export_merge")
    for batch in INC.archive_batches(bronze(spark, tables_dir), n_batches):
        INC.merge_silver_batch(spark, batch, location)
    return INC.read_export(spark, location)


# -- XML profiling -------------------------------------------------------------------------

def xml_path_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and occurrences of every element and attribute path."""
    from doclake.operators import xml_profile

    return xml_profile.path_profile(parsed(spark, tables_dir))


def xml_schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One schema that covers every bronze document, as ``(path, type)`` rows."""
    from doclake.operators import xml_profile

    return xml_profile.schema_table(xml_profile.merged_paths(parsed(spark, tables_dir)))


def delivery_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New elements, wider types and new repetitions in each delivery's XML."""
    from doclake.operators import xml_profile

    return xml_profile.delivery_changes(parsed(spark, tables_dir))


def bulk_xml_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the documents of bulk XML files to ``l_silver.bulk_data``; returns this load's rows.

    Files that aren't well-formed are listed in ``l_silver.broken_files``.
    """
    return S.ingest_xml_files(spark, folder)


# -- topic classifiers ---------------------------------------------------------------------

def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows (topic, label, document texts)."""
    return manifest_document_join(spark, tables_dir)


def topic_classifier_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train one classifier per training topic; one row of metrics per topic."""
    from doclake.operators import topics

    model_dir = tables.new_work_dir(spark, "topic_models")
    return topics.train(spark, _labelled(spark, tables_dir), model_dir)


def topic_classifier_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every qualified document for each topic with freshly trained models."""
    from doclake.operators import topics

    model_dir = tables.new_work_dir(spark, "topic_models")
    models = topics.train(spark, _labelled(spark, tables_dir), model_dir)
    return topics.score(models, silver(spark, tables_dir).where("is_qualified"))


# -- Python entry points -------------------------------------------------------------------

def udf_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English title of every document through the row-at-a-time Python UDF."""
    from doclake.functions.udfs import title_udf

    docs = parsed(spark, tables_dir).where("is_document")
    return docs.select("file_path", "filename", title_udf("en")(D.titles()).alias("title"))


def pandas_udf_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English title of every document through the Arrow-batched pandas UDF."""
    from doclake.functions.udfs import title_pandas_udf

    docs = parsed(spark, tables_dir).where("is_document")
    return docs.select("file_path", "filename", title_pandas_udf("en")(D.titles()).alias("title"))


def udtf_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members through the table function, joined laterally in SQL."""
    from doclake.functions.udfs import ArchiveMembers

    spark.udtf.register("archive_members", ArchiveMembers)
    archives(spark, tables_dir).select("path", "content").createOrReplaceTempView("archive_files")
    return spark.sql(
        "SELECT a.path, m.filename, m.member_bytes, m.failed "
        "FROM archive_files a, LATERAL archive_members(a.content) m"
    )
