"""Links replies to the messages they quote, and takes the quotations out.

Lines that start with > are quoted, once for each >. Neighbouring lines of one
level make a passage, which a blank line ends. The normalised text of every
quoted passage is matched, by its hash, with what other messages of the
conversation wrote themselves, however its lines are wrapped; so is every single
line, for passages quoted in part. Only what is found there is taken out; other
quoted text, such as console output, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstat.session import cut_lineage

_MARKS = r"^(?:[ \t]*>)+"
# Lines that mail programs put before a quotation, such as "On Monday, A wrote:".
_INTRODUCTION = r"(?i)^(?:on .*wrote|am .*schrieb.*|le .*écrit ?|el .*escribió) ?:\s*$"


def _quoted_lines(text: Column) -> Column:
    """Lines with their quote level, and what they quote or say in ``plain`` form."""
    def parse(line: Column) -> Column:
        bare = F.regexp_replace(line, _MARKS, "")
        plain = F.lower(F.trim(F.regexp_replace(bare, r"\s+", " ")))
        level = F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
        return F.struct(level.alias("level"), line.alias("text"), plain.alias("plain"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)


def _with_hashes(messages: DataFrame) -> DataFrame:
    """Give each of ``lines`` its ``hash`` and that of its ``passage``, both null for a blank line."""
    def hashed(plain: Column) -> Column:
        return F.when(plain != "", F.xxhash64(plain))

    def start(line: Column, at: Column) -> Column:
        before = F.get("lines", at - 1)
        goes_on = (before["level"] == line["level"]) & (before["plain"] != "") & (line["plain"] != "")
        return F.when(~F.coalesce(goes_on, F.lit(False)), at)

    def passage(first: Column, number: Column) -> Column:
        return F.slice("lines", first + 1, F.coalesce(F.get("starts", number + 1), F.size("lines")) - first)

    passages = F.transform(F.transform("starts", passage), lambda lines: F.struct(
        lines.alias("lines"), hashed(F.array_join(lines["plain"], " ")).alias("hash")))
    lines = F.flatten(F.transform(passages, lambda whole: F.transform(whole["lines"], lambda line: F.struct(
        line["level"].alias("level"), line["text"].alias("text"), hashed(line["plain"]).alias("hash"),
        whole["hash"].alias("passage")))))
    return messages.withColumn("starts", F.array_compact(F.transform("lines", start))).withColumn("lines", lines).drop("starts")


# Turns of a conversation that are looked through at once.
_BLOCK = 1000


def _last_writer(lines: DataFrame, keys: list[str]) -> DataFrame:
    """For each turn of ``keys``, the last earlier one that is ``own``, as ``source``.

    Looks inside blocks of turns first, then at what earlier blocks end with,
    so that no task sorts all turns of a large conversation.
    """
    blocks = lines.withColumn("block", F.floor(F.col("turn") / _BLOCK))
    own = F.max(F.when(F.col("own"), F.col("turn")))
    before = [Window.partitionBy(*keys, *more).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
              for more, order in ((["block"], "turn"), ([], "block"))]
    ends = blocks.groupBy(*keys, "block").agg(own.alias("end")).select(*keys, "block", F.max("end").over(before[1]).alias("end"))
    return (blocks.join(ends, [*keys, "block"])
            .select(*keys, "turn", "own", F.coalesce(own.over(before[0]), "end").alias("source")))


def _with_branches(answers: DataFrame) -> DataFrame:
    """Add ``branch`` and ``position`` to turns, of which those that open a branch are marked ``opens``.

    Like ``_last_writer``, this looks inside blocks of turns, then at the blocks before.
    """
    blocks = answers.withColumn("block", F.floor(F.col("turn") / _BLOCK))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn")
    across = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.withColumn("at", F.row_number().over(inside)).withColumn(
        "opened", F.max(F.when(F.col("opens"), F.struct("turn", "at"))).over(inside))

    def moved(opened: str) -> Column:
        place = F.col("offset") + F.col(f"{opened}.at")
        return F.when(F.col(opened).isNotNull(), F.struct(F.col(f"{opened}.turn").alias("turn"), place.alias("at")))
    before = (blocks.groupBy("conv_id", "block").agg(F.count("*").alias("size"), F.max("opened").alias("last"))
              .withColumn("offset", F.sum("size").over(across) - F.col("size"))
              .select("conv_id", "block", "offset",
                      F.max(moved("last")).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("open")))
    opened = F.coalesce(moved("opened"), "open")
    return blocks.join(before, ["conv_id", "block"]).select(
        *answers.columns, opened["turn"].alias("branch"), (F.col("offset") + F.col("at") - opened["at"]).alias("position"))


def link_quotations(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations without quotations, in which every message names the one it answers.

    Returns ``conv_id, turn, role, reply_to, branch, position, quoted_lines, content``,
    one row a message. ``reply_to`` is the earlier turn that wrote most of the passages
    and lines quoted at the first level, where the last one to write them counts; the
    later one in a tie; the last earlier turn if nothing is quoted or known;
    null if there is none. An answer never comes before what it answers, so the
    order of turns is the order of replies. ``content`` is the message without
    the lines that an earlier turn wrote and without the line that introduces them.

    A branch is a run of turns of which each answers the one before. It is named by
    its first turn, which answers an older one or none, and ``position`` counts its
    turns from 0. A branch read in that order is one chat.

    Messages stay apart as rows, since one conversation can hold a large part
    of them. A null text is empty. Repeated turns are answered as one and each
    keeps its row; a null conversation or turn is linked with nothing.
    """
    parsed = cut_lineage(_with_hashes(messages.select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        _quoted_lines(F.col(text_col)).alias("lines"))), "messages")
    hashes = F.array_union(F.arrays_zip("lines.hash", "lines.level"),
                           F.arrays_zip(F.col("lines.passage").alias("hash"), "lines.level"))
    said = (parsed.where("conv_id is not null and turn is not null")
            .select("conv_id", "turn", F.inline(hashes)).where("hash is not null"))
    found = cut_lineage(
        _last_writer(said.groupBy("conv_id", "hash", "turn").agg(
            F.bool_or(F.col("level") == 0).alias("own")), ["conv_id", "hash"])
        .where("source is not null").drop("own").join(said.where("level > 0").distinct(), ["conv_id", "hash", "turn"]),
        "quoted-lines")
    linked = (found.where("level = 1").groupBy("conv_id", "turn", "source").agg(F.count("*").alias("shared"))
              .groupBy("conv_id", "turn").agg(F.max(F.struct("shared", "source")).alias("best")))
    known = found.groupBy("conv_id", "turn").agg(F.collect_set("hash").alias("known"))

    turns = parsed.select("conv_id", "turn", F.lit(True).alias("own")).where(
        "conv_id is not null and turn is not null").distinct()
    reply_to = F.coalesce("best.source", "source")
    answers = cut_lineage(
        _last_writer(turns, ["conv_id"]).join(linked, ["conv_id", "turn"], "left")
        .select("conv_id", "turn", reply_to.alias("reply_to"),
                F.coalesce(reply_to != F.col("source"), F.lit(True)).alias("opens")), "answers")
    answers = _with_branches(answers).join(known, ["conv_id", "turn"], "left")

    def gone(line: Column) -> Column:
        # Blank quoted lines go with the others.
        written = F.array_contains("known", line["hash"]) | F.array_contains("known", line["passage"])
        return F.coalesce((line["level"] > 0) & F.coalesce(written, F.size("known") > 0), F.lit(False))

    def kept(line: Column, at: Column) -> Column:
        return ~gone(line) & ~(line["text"].rlike(_INTRODUCTION) & gone(F.get("lines", at + 1)))
    quotes = F.size(F.filter("lines", lambda line: line["level"] > 0))
    content = F.trim(F.array_join(F.transform(F.filter("lines", kept), lambda line: line["text"]), "\n"))
    return (parsed.join(answers, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "reply_to", "branch", "position", quotes.alias("quoted_lines"),
                    content.alias("content")))
