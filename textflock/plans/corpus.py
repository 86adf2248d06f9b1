"""Corpus jobs: load, filter, clean, cut, id and encode posts for publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from textflock.functions import messages as M, text as TX
from textflock.sources.tables import read_table

ID_NAMESPACE = "textflock/post"


# ---------------------------------------------------------------- building blocks

def distinct_posts(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Posts with exact repeated rows counted once (copies share post_id).

    Copies are whole-row equal, so a filter on ``split`` is applied before
    the de-duplication, where it reaches the Parquet scan.
    """
    posts = read_table(spark, root, "posts")
    if split is not None:
        posts = posts.where(F.col("split") == split)
    return posts.dropDuplicates(["post_id"])


def categories_table(spark: SparkSession, root: str,
                     categories: Sequence[str] | None = None) -> DataFrame:
    """``category, target``: target is the position in code-point order.

    With no list, every group of the ``newsgroups`` dimension table is a
    category.  Either way the table has one row per category, so it is
    bounded by the category list, not by the corpus.
    """
    if categories is None:
        names = read_table(spark, root, "newsgroups").select(
            TX.normalize_group("group_name").alias("category")).distinct()
    else:
        cleaned = sorted({c.strip().lower() for c in categories})
        names = spark.createDataFrame([(c,) for c in cleaned], "category string")
    return names.select("category", (F.row_number().over(Window.orderBy("category")) - 1)
                        .cast("int").alias("target"))


def with_category(posts: DataFrame) -> DataFrame:
    """Add ``category``: the group name trimmed and lower-cased."""
    return posts.withColumn("category", TX.normalize_group("group_name"))


def scan_corpus_split(spark: SparkSession, root: str, categories: Sequence[str] | None = None,
                      split: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept, rejects): posts of known categories with their target; the rest."""
    posts = with_category(distinct_posts(spark, root, split))
    # one row per category: Spark broadcasts it when its estimated size is
    # under spark.sql.autoBroadcastJoinThreshold, and shuffles otherwise
    cats = categories_table(spark, root, categories)
    kept = posts.join(cats, "category", "inner").select(
        "post_id", "category", "target", "split", F.col("raw_text").alias("text"))
    rejects = posts.join(cats, "category", "left_anti").select(
        "post_id", "group_name", "category", "split", F.lit("unknown_category").alias("reason"))
    return kept, rejects


def clean_posts_df(posts: DataFrame) -> DataFrame:
    """``post_id, text`` with headers, footers and quotes stripped."""
    return posts.select("post_id", TX.clean_text("raw_text").alias("text"))


def post_uuid(col="post_id"):
    """The repeatable message id of a post."""
    return TX.stable_uuid(ID_NAMESPACE, col)


# ---------------------------------------------------------------- jobs

def scan_corpus(spark: SparkSession, root: str, categories: Sequence[str] | None = None,
                rejects_out: str | None = None) -> DataFrame:
    """One row per post of a known category: raw text, category, split, target.

    Posts of other groups are written to ``rejects_out`` (default: a fresh
    folder under the checkpoint root).
    """
    from textflock.session import scratch_dir
    kept, rejects = scan_corpus_split(spark, root, categories)
    rejects.write.mode("overwrite").parquet(rejects_out or scratch_dir(spark, "corpus-rejects"))
    return kept


SCAN_CORPUS_SQL = """
WITH p AS (SELECT DISTINCT * FROM posts),
c AS (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS target
      FROM (SELECT DISTINCT lower(trim(group_name)) AS category FROM newsgroups))
SELECT p.post_id, c.category, c.target, p.split, p.raw_text AS text
FROM p JOIN c ON lower(trim(p.group_name)) = c.category
"""


def filter_corpus(spark: SparkSession, root: str, split: str = "train",
                  categories: Sequence[str] | None = None) -> DataFrame:
    """Posts of one split and a list of categories (names trimmed, lower-cased).

    With no list, every category found in the posts is kept.  The filter on
    ``split`` is pushed to the Parquet scan.
    """
    posts = with_category(distinct_posts(spark, root, split))
    if categories is not None:
        wanted = sorted({c.strip().lower() for c in categories})
        posts = posts.where(F.col("category").isin(wanted))
    return posts.select("post_id", "category", "split")


FILTER_CORPUS_SQL = """
SELECT DISTINCT post_id, lower(trim(group_name)) AS category, split
FROM posts WHERE split = 'train'
"""


def strip_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each post without its header block (everything through the first blank line)."""
    return distinct_posts(spark, root).select("post_id", TX.strip_headers("raw_text").alias("text"))


STRIP_HEADERS_SQL = r"""
WITH p AS (SELECT DISTINCT post_id, raw_text AS t FROM posts),
q AS (SELECT post_id, t, instr(t, chr(10) || chr(10)) AS a,
             instr(t, chr(10) || chr(13) || chr(10)) AS b FROM p)
SELECT post_id,
  CASE WHEN starts_with(t, chr(10)) THEN substring(t, 2)
       WHEN starts_with(t, chr(13) || chr(10)) THEN substring(t, 3)
       WHEN t = '' OR t = chr(13) THEN ''
       WHEN a > 0 AND (b = 0 OR a < b) THEN substring(t, a + 2)
       WHEN b > 0 THEN substring(t, b + 3)
       WHEN ends_with(t, chr(10)) OR ends_with(t, chr(10) || chr(13)) THEN ''
       ELSE t END AS text
FROM q
"""


def strip_footers(spark: SparkSession, root: str) -> DataFrame:
    """Each post without its signature (from the last dashes-only line)."""
    return distinct_posts(spark, root).select("post_id", TX.strip_footers("raw_text").alias("text"))


STRIP_FOOTERS_SQL = r"""
WITH p AS (SELECT DISTINCT post_id, raw_text AS t FROM posts),
l AS (SELECT post_id, t, string_split(t, chr(10)) AS lines FROM p),
s AS (SELECT post_id, t, lines,
             list_filter(range(1, len(lines) + 1),
                         lambda i: regexp_full_match(lines[i], '-{2,} *\r?')) AS seps FROM l)
SELECT post_id,
  CASE WHEN len(seps) = 0 THEN t
       ELSE array_to_string(lines[1:seps[-1] - 1], chr(10)) END AS text
FROM s
"""


def strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each post without quoted (``>``) and reply-attribution lines."""
    return distinct_posts(spark, root).select("post_id", TX.strip_quotes("raw_text").alias("text"))


STRIP_QUOTES_SQL = r"""
WITH p AS (SELECT DISTINCT post_id, raw_text AS t FROM posts)
SELECT post_id, array_to_string(list_filter(string_split(t, chr(10)),
    lambda x: NOT (starts_with(x, '>')
              OR regexp_matches(x, '(writes:|wrote:)[ \r]*$'))), chr(10)) AS text
FROM p
"""


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned body of every post: headers, footers, then quotes removed."""
    return clean_posts_df(distinct_posts(spark, root))


def truncate_text(spark: SparkSession, root: str, n: int = TX.PUBLISH_CHARS) -> DataFrame:
    """First ``n`` code points of each ``doc_vectors`` text, and whether it was cut."""
    dv = read_table(spark, root, "doc_vectors")
    return dv.select("seq", TX.truncate("text", n).alias("short_text"),
                     (TX.code_points("text") > n).alias("truncated"))


TRUNCATE_TEXT_SQL = """
SELECT seq, substring(text, 1, 140) AS short_text, length(text) > 140 AS truncated
FROM doc_vectors
"""


def flatten_newlines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message's ``text`` attribute with newlines flattened."""
    bus = read_table(spark, root, "bus_messages").dropDuplicates(["message_id"])
    return (bus.where(M.has_attribute("text"))
            .select("message_id", M.decoded_text().alias("flat_text")))


FLATTEN_NEWLINES_SQL = """
SELECT DISTINCT message_id, replace(attributes['text'], chr(10), ' ') AS flat_text
FROM bus_messages WHERE list_contains(map_keys(attributes), 'text')
"""


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable, per-post message id (MD5 of the post id, UUID layout)."""
    return distinct_posts(spark, root).select("post_id", post_uuid().alias("uuid"))


ASSIGN_IDS_SQL = """
WITH p AS (SELECT DISTINCT post_id FROM posts),
h AS (SELECT post_id, md5('textflock/post' || chr(31) || post_id::VARCHAR) AS h FROM p)
SELECT post_id, substring(h, 1, 8) || '-' || substring(h, 9, 4) || '-' || substring(h, 13, 4)
       || '-' || substring(h, 17, 4) || '-' || substring(h, 21, 12) AS uuid
FROM h
"""


def encode_messages_df(df: DataFrame, text_col: str = "text", uuid_col: str = "uuid") -> DataFrame:
    """Flatten, then UTF-8 payload plus the ``{text, uuid}`` attributes."""
    flat = TX.flatten_newlines(text_col)
    return df.withColumn(text_col, flat).withColumn("payload", M.encode_payload(text_col)) \
             .withColumn("attributes", M.message_attributes(text_col, uuid_col))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every post's raw text as a bus message (no stripping or cutting)."""
    posts = distinct_posts(spark, root).select(
        "post_id", F.col("raw_text").alias("text"), post_uuid().alias("uuid"))
    return encode_messages_df(posts).select("post_id", "payload", "attributes")


ENCODE_MESSAGES_SQL = """
WITH p AS (SELECT DISTINCT post_id, raw_text FROM posts),
h AS (SELECT post_id, replace(raw_text, chr(10), ' ') AS text,
             md5('textflock/post' || chr(31) || post_id::VARCHAR) AS h FROM p)
SELECT post_id, encode(text) AS payload,
       MAP {'text': text, 'uuid': substring(h, 1, 8) || '-' || substring(h, 9, 4) || '-'
            || substring(h, 13, 4) || '-' || substring(h, 17, 4) || '-' || substring(h, 21, 12)}
         AS attributes
FROM h
"""


_CLEAN_CTE = r"""
h1 AS (SELECT post_id, t, instr(t, chr(10) || chr(10)) AS a,
              instr(t, chr(10) || chr(13) || chr(10)) AS b FROM k),
h AS (SELECT post_id,
  CASE WHEN starts_with(t, chr(10)) THEN substring(t, 2)
       WHEN starts_with(t, chr(13) || chr(10)) THEN substring(t, 3)
       WHEN t = '' OR t = chr(13) THEN ''
       WHEN a > 0 AND (b = 0 OR a < b) THEN substring(t, a + 2)
       WHEN b > 0 THEN substring(t, b + 3)
       WHEN ends_with(t, chr(10)) OR ends_with(t, chr(10) || chr(13)) THEN ''
       ELSE t END AS t FROM h1),
f1 AS (SELECT post_id, t, string_split(t, chr(10)) AS lines FROM h),
f2 AS (SELECT post_id, t, lines, list_filter(range(1, len(lines) + 1),
              lambda i: regexp_full_match(lines[i], '-{2,} *\r?')) AS seps FROM f1),
f AS (SELECT post_id, CASE WHEN len(seps) = 0 THEN t
                      ELSE array_to_string(lines[1:seps[-1] - 1], chr(10)) END AS t FROM f2),
q AS (SELECT post_id, array_to_string(list_filter(string_split(t, chr(10)),
        lambda x: NOT (starts_with(x, '>') OR regexp_matches(x, '(writes:|wrote:)[ \r]*$'))),
        chr(10)) AS t FROM f)"""

CLEAN_POSTS_SQL = ("WITH k AS (SELECT DISTINCT post_id, raw_text AS t FROM posts)," + _CLEAN_CTE
                   + "\nSELECT post_id, t AS text FROM q\n")


def take_first(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` training posts by post id, cleaned: the demo slice.

    The ``n`` smallest distinct ids come from an id-only projection
    (``orderBy(...).limit(n)`` plans as a top-n, so only ids move); those
    ``n`` rows are then read with their text, broadcast-joined by a list of
    ``n`` ids, and only they are cleaned.
    """
    train = read_table(spark, root, "posts").where(F.col("split") == "train")
    first_ids = train.select("post_id").distinct().orderBy("post_id").limit(n)
    first = train.join(F.broadcast(first_ids), "post_id", "left_semi") \
        .select("post_id", "raw_text").dropDuplicates(["post_id"])
    return first.select("post_id", TX.clean_text("raw_text").alias("text"),
                        F.row_number().over(Window.orderBy("post_id")).cast("int").alias("rank"))


TAKE_FIRST_SQL = ("WITH k AS (SELECT DISTINCT post_id, raw_text AS t FROM posts WHERE split = 'train'"
                  " ORDER BY post_id LIMIT 10)," + _CLEAN_CTE
                  + "\nSELECT post_id, t AS text, row_number() OVER (ORDER BY post_id)::INT AS rank"
                    " FROM q\n")


def text_digest(col="raw_text"):
    """SHA-256 of the UTF-8 bytes: equal exactly when the texts are equal."""
    return F.sha2(F.col(col) if isinstance(col, str) else col, 256)


def corpus_profile(spark: SparkSession, root: str) -> DataFrame:
    """Posts per category and split, with empty-after-cleaning and crossposted counts.

    Crossposts are found by grouping a 256-bit digest of the text rather
    than the text itself, so the shuffle moves 64 characters per post.
    """
    posts = with_category(distinct_posts(spark, root)).withColumn("digest", text_digest())
    shared = (posts.groupBy("digest").agg(F.count("*").alias("copies"))
              .where(F.col("copies") > 1).select("digest", F.lit(1).alias("shared")))
    flagged = posts.join(shared, "digest", "left")
    return flagged.groupBy("category", "split").agg(
        F.count("*").alias("posts"),
        F.sum(F.when(TX.clean_text("raw_text").rlike(r"^\s*$"), 1).otherwise(0))
         .cast("long").alias("empty_after_cleaning"),
        F.sum(F.coalesce(F.col("shared"), F.lit(0))).cast("long").alias("crossposted"),
        F.sum(TX.code_points("raw_text")).cast("long").alias("chars"))


CORPUS_PROFILE_SQL = ("WITH p AS (SELECT DISTINCT * FROM posts), k AS (SELECT post_id, raw_text AS t"
                      " FROM p)," + _CLEAN_CTE + r""",
s AS (SELECT raw_text FROM p GROUP BY raw_text HAVING count(*) > 1)
SELECT lower(trim(p.group_name)) AS category, p.split, count(*) AS posts,
       count(*) FILTER (WHERE regexp_full_match(q.t, '\s*')) AS empty_after_cleaning,
       count(*) FILTER (WHERE s.raw_text IS NOT NULL) AS crossposted,
       sum(length(p.raw_text))::BIGINT AS chars
FROM p JOIN q USING (post_id) LEFT JOIN s ON s.raw_text = p.raw_text
GROUP BY ALL
""")


def crossposted_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts shared by two or more post ids, identified by their smallest id."""
    posts = with_category(distinct_posts(spark, root)).select(
        "post_id", "category", text_digest().alias("digest"))
    return (posts.groupBy("digest")
            .agg(F.min("post_id").alias("first_post"),
                 F.array_sort(F.collect_list("post_id")).alias("post_ids"),
                 F.array_sort(F.collect_set("category")).alias("categories"),
                 F.count("*").alias("n_posts"))
            .where(F.col("n_posts") >= 2).drop("digest"))


CROSSPOSTED_TEXTS_SQL = """
WITH p AS (SELECT DISTINCT post_id, group_name, raw_text FROM posts)
SELECT min(post_id) AS first_post, list_sort(list(post_id)) AS post_ids,
       list_sort(list(DISTINCT lower(trim(group_name)))) AS categories, count(*) AS n_posts
FROM p GROUP BY raw_text HAVING count(*) >= 2
"""


def published_messages(spark: SparkSession, root: str, split: str = "train",
                       categories: Sequence[str] | None = None,
                       limit: int | None = None) -> DataFrame:
    """The producer's messages: filter, clean, cut to 140, id, flatten, encode."""
    kept, _ = scan_corpus_split(spark, root, categories, split)
    if limit is not None:
        kept = kept.orderBy("post_id").limit(limit)
    cut = kept.select("post_id", TX.truncate(TX.clean_text("text"), TX.PUBLISH_CHARS).alias("text"),
                      post_uuid().alias("uuid"))
    return encode_messages_df(cut).select("post_id", "uuid", "text", "payload", "attributes")


def publish_corpus(spark: SparkSession, root: str, out: str | None = None, split: str = "train",
                   categories: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """The producer end to end: build the messages and write them to ``out``.

    Ids come from the post id, so a rerun writes the same messages; the
    folder is overwritten as a whole.  Returns the written messages.
    """
    from textflock.session import scratch_dir
    from textflock.sources.sinks import write_messages
    out = out or scratch_dir(spark, "published-messages")
    write_messages(published_messages(spark, root, split, categories, limit), out)
    return spark.read.parquet(out)


PUBLISH_CORPUS_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM posts),
k AS (SELECT p.post_id, p.raw_text AS t FROM p
      JOIN (SELECT DISTINCT lower(trim(group_name)) AS category FROM newsgroups) c
        ON lower(trim(p.group_name)) = c.category
      WHERE p.split = 'train'),
h1 AS (SELECT post_id, t, instr(t, chr(10) || chr(10)) AS a,
              instr(t, chr(10) || chr(13) || chr(10)) AS b FROM k),
h AS (SELECT post_id,
  CASE WHEN starts_with(t, chr(10)) THEN substring(t, 2)
       WHEN starts_with(t, chr(13) || chr(10)) THEN substring(t, 3)
       WHEN t = '' OR t = chr(13) THEN ''
       WHEN a > 0 AND (b = 0 OR a < b) THEN substring(t, a + 2)
       WHEN b > 0 THEN substring(t, b + 3)
       WHEN ends_with(t, chr(10)) OR ends_with(t, chr(10) || chr(13)) THEN ''
       ELSE t END AS t FROM h1),
f1 AS (SELECT post_id, t, string_split(t, chr(10)) AS lines FROM h),
f2 AS (SELECT post_id, t, lines, list_filter(range(1, len(lines) + 1),
              lambda i: regexp_full_match(lines[i], '-{2,} *\r?')) AS seps FROM f1),
f AS (SELECT post_id, CASE WHEN len(seps) = 0 THEN t
                      ELSE array_to_string(lines[1:seps[-1] - 1], chr(10)) END AS t FROM f2),
q AS (SELECT post_id, array_to_string(list_filter(string_split(t, chr(10)),
        lambda x: NOT (starts_with(x, '>') OR regexp_matches(x, '(writes:|wrote:)[ \r]*$'))),
        chr(10)) AS t FROM f),
c AS (SELECT post_id, replace(substring(t, 1, 140), chr(10), ' ') AS text,
             md5('textflock/post' || chr(31) || post_id::VARCHAR) AS h FROM q),
u AS (SELECT post_id, text, substring(h, 1, 8) || '-' || substring(h, 9, 4) || '-'
             || substring(h, 13, 4) || '-' || substring(h, 17, 4) || '-'
             || substring(h, 21, 12) AS uuid FROM c)
SELECT post_id, uuid, text, encode(text) AS payload,
       MAP {'text': text, 'uuid': uuid} AS attributes
FROM u
"""


def corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posts, distinct cleaned texts and characters at every level of the corpus.

    One row for each hierarchy and category, each hierarchy, and the whole corpus, and each
    of these by split and for all splits; NULL means all.  Posts are first summed up by
    text and category, so only those sums are repeated for the levels above.
    """
    groups = read_table(spark, root, "newsgroups").groupBy(TX.normalize_group("group_name").alias("category")).agg(F.min("hierarchy").alias("hierarchy"))
    posts = with_category(distinct_posts(spark, root)).withColumn("clean", TX.clean_text("raw_text"))
    texts = (posts.join(groups, "category").groupBy("hierarchy", "category", "split", text_digest("clean").alias("text"))
             .agg(F.count("*").alias("n"), F.sum(TX.code_points("clean")).alias("chars")))
    h, c, s = (F.col(x) for x in ("hierarchy", "category", "split"))
    levels = texts.groupingSets([[h, c, s], [h, c], [h, s], [h], [s], []], h, c, s)
    totals = levels.agg(F.sum("n").cast("long").alias("posts"), F.countDistinct("text").alias("texts"), F.sum("chars").cast("long").alias("chars"))
    return totals.where("posts > 0")


CORPUS_TOTALS_SQL = ("WITH p AS (SELECT DISTINCT * FROM posts), k AS (SELECT post_id, raw_text AS t FROM p)," + _CLEAN_CTE + """,
g AS (SELECT DISTINCT hierarchy, lower(trim(group_name)) AS category FROM newsgroups)
SELECT hierarchy, category, p.split, count(*) AS posts, count(DISTINCT q.t) AS texts, sum(length(q.t))::BIGINT AS chars
FROM p JOIN q USING (post_id) JOIN g ON g.category = lower(trim(p.group_name))
GROUP BY GROUPING SETS ((hierarchy, category, split), (hierarchy, category), (hierarchy, split), (hierarchy), (split), ())
HAVING count(*) > 0
""")
