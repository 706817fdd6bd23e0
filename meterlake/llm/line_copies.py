"""Find lines that repeat an earlier line of the corpus, exactly or nearly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from meterlake.functions.joins import broadcast_if_small
from meterlake.llm.words import hashed_shingles, let, words
from meterlake.session import reliable_checkpoint
from meterlake.sources.tables import read_table

# Similarity 4/5 in whole numbers, so that no rounding decides.
SHARE, WHOLE = 4, 5
# Tokens looked at beyond the shortest prefix: more of them leave fewer lines to compare.
MORE = 2
# Largest number of line keys sent to every executor.
BROADCAST_KEYS = 1_000_000
# How much longer each searched run of a token's lines is than all before it.
RUN = 4


def prefix_size(n: Column) -> Column:
    """Of two similar lines, each has a common token among so many first ones, in any order both use."""
    return n - F.ceil(n * SHARE / WHOLE) + 1


def lowest(tokens: Column) -> Column:
    """The smallest distinct tokens: as many as :func:`prefix_size` asks for, and MORE.

    Two similar lines have MORE + 1 common tokens among them, or all of the shorter list.
    """
    return let(tokens, lambda t: F.slice(F.sort_array(F.array_distinct(t)), F.lit(1), prefix_size(F.size(t)).cast("int") + MORE))


def lines_of(docs: DataFrame) -> DataFrame:
    """Non-blank lines: doc_id, line_no (from 0), line and key (equal for equal lines)."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.ltrim("line", F.lit(" \t\x0b\f\r")) != "").withColumn("key", F.xxhash64("line", F.octet_length("line")))


def token_places(lines: DataFrame) -> DataFrame:
    """Where the tokens of distinct lines (key, first, tokens) stand when the rarest come first.

    Returns token, key, first, n (tokens of the line), at (place in the line) and nth
    (place among those of its tokens that other lines have too), for all lines that can
    be similar to another.  Tokens of one line alone have places but no rows.
    """
    sized = lines.select("key", "first", F.size("tokens").alias("n"), "tokens")
    tokens = sized.select("key", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    line = W.partitionBy("key")
    ranked = tokens.join(counts, "token").withColumn("nth", F.row_number().over(line.orderBy("df", "token"))).withColumn("shared", F.count("*").over(line))
    # Tokens of one line alone are the rarest: they stand first and meet nobody.
    placed = ranked.join(sized.select("key", "first", "n"), "key").withColumn("at", F.col("nth") + F.col("n") - F.col("shared"))
    return placed.where(WHOLE * F.col("shared") >= SHARE * F.col("n")).select("token", "key", "first", "n", "at", "nth")


def token_lists(places: DataFrame) -> DataFrame:
    """Each token's lines that have it among their first ones, with their rank in the token's list."""
    order = W.partitionBy("token").orderBy("first", "key")
    short = places.where(F.col("at") <= prefix_size(F.col("n")))
    return short.select("token", "key", "n", "at", "nth", F.row_number().over(order).alias("rank"))


def meetings(lists: DataFrame, run: DataFrame) -> DataFrame:
    """Rows x of ``lists`` with earlier rows y of the same token in ``run``, if the two lines can be similar."""
    x, y = lists.alias("x"), run.alias("y")
    fits = WHOLE * F.least("x.n", "y.n") >= SHARE * F.greatest("x.n", "y.n")
    # Common are at most this token, those before it that other lines have too, and those after it in either line.
    most = F.least("x.nth", "y.nth") + F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    fits &= most * (WHOLE + SHARE) >= SHARE * (F.col("x.n") + F.col("y.n"))
    return x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("y.rank") < F.col("x.rank")) & fits)


def similar_lines(lines: DataFrame) -> DataFrame:
    """For distinct lines (key, first, tokens): key, an earlier similar line's ``match``, and similarity.

    Tokens are ordered by rarity; a line is compared with earlier lines that have
    one of its first tokens and pass the length and positional filters.  The lists
    of lines per token are searched from their start, in runs that grow RUN times,
    and a line leaves with its first match, so groups of many alike lines are not
    compared pair by pair.
    """
    open_lines = reliable_checkpoint(token_places(lines), persist=False)
    sets = reliable_checkpoint(open_lines.groupBy("key").agg(F.first("n").alias("n"), F.collect_list("token").alias("tokens")), persist=False)
    lists = reliable_checkpoint(token_lists(open_lines), persist=False)
    longest = lists.agg(F.max("rank")).first()[0] or 0

    found, start = None, 1
    open_lists = lists
    while start < longest:
        met = meetings(open_lists, lists.where(F.col("rank").between(start, RUN * start - 1)))
        pairs = met.groupBy(F.col("x.key").alias("key"), F.col("y.key").alias("match")).agg(
            F.first("x.n").alias("n"), F.first("y.n").alias("m"), F.min("x.at").alias("at"), F.min("y.at").alias("match_at")
        )
        # From the first common token on, no more can be common than either line has left.
        most = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("match_at")) + 1
        pairs = pairs.where(most * (WHOLE + SHARE) >= SHARE * (F.col("n") + F.col("m"))).select("key", "match")
        mine = sets.select("key", F.col("n").alias("n"), F.col("tokens").alias("mine"))
        other = sets.select(F.col("key").alias("match"), F.col("n").alias("m"), F.col("tokens").alias("other"))
        common = F.size(F.array_intersect("mine", "other"))
        compared = pairs.join(mine, "key").join(other, "match").select("key", "match", common.alias("c"), (F.col("n") + F.col("m") - common).alias("u"))
        matched = compared.where(WHOLE * F.col("c") >= SHARE * F.col("u")).groupBy("key").agg(F.max_by(F.struct("match", (F.col("c") / F.col("u")).alias("similarity")), F.col("c") / F.col("u")).alias("best"))
        matched = reliable_checkpoint(matched.select("key", "best.match", "best.similarity"))
        found = matched if found is None else found.unionByName(matched)
        start *= RUN
        open_lists = reliable_checkpoint(open_lists.where(F.col("rank") > start).join(matched, "key", "left_anti"), persist=False)
        if open_lists.isEmpty():
            break
    return found if found is not None else lines.select("key", F.col("key").alias("match"), F.lit(1.0).alias("similarity")).where("false")


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove because an earlier line says the same.

    Returns doc_id, line_no, first_doc_id and first_line_no (where the same or a
    similar line stands before, by doc_id and line number) and similarity: 1 for
    an equal line, else the share of common tokens, 0.8 at least.  Tokens are runs
    of five lower-cased words; a shorter line is one token.

    Null texts have no lines, and blank lines are never repeats.  Very long lines
    are compared whole.  Rows that repeat a doc_id are searched as well; lines
    equal in place and text count once.  Rows without doc_id are left out.
    """
    lines = lines_of(docs)
    place = F.struct("doc_id", "line_no")
    sketched = lines.select("key", lowest(hashed_shingles(words(F.col("line")))).alias("low"))
    distinct = reliable_checkpoint(lines.select("key", place.alias("place")).groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("copies")), persist=False)

    # Only lines with enough low tokens in common can be similar.
    low = sketched.groupBy("key").agg(F.first("low").alias("low")).select("key", F.size("low").alias("n"), F.explode("low").alias("token"))
    shared = low.groupBy("token").agg(F.count("*").alias("lines")).where("lines > 1").select("token")
    met = low.join(shared, "token", "left_semi").groupBy("key").agg(F.count("*").alias("met"), F.first("n").alias("n"))
    near = met.where(F.col("met") >= F.least(F.lit(MORE + 1), F.col("n"))).select("key")
    wanted = distinct.select("key", "first").join(reliable_checkpoint(near, persist=False), "key")
    wanted = reliable_checkpoint(wanted, persist=False)
    texts = lines.join(broadcast_if_small(wanted, BROADCAST_KEYS), "key").where(place == F.col("first")).select("key", "first", "line")
    tokens = F.array_distinct(hashed_shingles(words(F.col("line"))))
    whole = reliable_checkpoint(texts.select("key", "first", tokens.alias("tokens")).dropDuplicates(["key"]), persist=False)

    matches = similar_lines(whole).join(wanted.select(F.col("key").alias("match"), F.col("first").alias("earlier")), "match")
    known = distinct.select("key", "first", "copies").join(matches, "key", "left").where("copies > 1 or match is not null").drop("copies")
    repeats = lines.withColumn("place", place).join(broadcast_if_small(reliable_checkpoint(known)), "key")
    again = F.col("place") > F.col("first")
    source = F.when(again, F.col("first")).otherwise(F.col("earlier"))
    return repeats.where(again | F.col("match").isNotNull()).select(
        "doc_id", "line_no", source["doc_id"].alias("first_doc_id"), source["line_no"].alias("first_line_no"), F.when(again, 1.0).otherwise(F.col("similarity")).alias("similarity")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines found by :func:`find_repeated_lines`; an emptied text stays as ''."""
    gone = find_repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    joined = docs.join(gone, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).select(*docs.columns)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all ``documents`` that repeat an earlier one."""
    return find_repeated_lines(read_table(spark, folder, "documents"))
