"""Reconstruct conversation threads from messages that quote each other, as in mailing lists and forums.

Quoted passages are hashed and joined to their source messages, which recovers the reply structure without
reply headers. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.tables import ScratchTables, join_groups
from millrace.session import materialize

# Consecutive non-blank lines with the same quote prefix, if any. Assumes spaces have been removed.
_PARAGRAPH = r"(?dm)^(>*+).++(?:\n\1[^>\n].*+)*+"
_QUOTED_LINE = r"^[ \t]*+>.*+\n?"
_CODE_BLOCK = r"^```.*+\n(?:(?!```).*+\n)*+```"
_CODE_BLOCK_WITHOUT_QUOTES = r"^```.*+\n(?:(?!```|[ \t]*+>).*+\n)*+```"
# An attribution line such as "On Monday, Kim wrote:" before a quote, in English, German, French or Spanish: an
# optional timestamp, an optional name or address, and the verb. In German the name may follow the verb.
_ATTRIBUTION_DATE = (
    r"(?:(?:On|Am|Le|El) .{0,60}\d\S*+(?: [AaPp]\.?[Mm]\.?,?)? |(?:\S++ )?\S+, )?"
)
_ATTRIBUTION_AUTHOR = r"(?:(?:[^\p{Ll}\s]\S*+ |(?:van|von|de|der) ){0,6}|\S++ )"
_ATTRIBUTION = rf"^(?=.*+(?<=:|: )\n\s*+>){_ATTRIBUTION_DATE}{_ATTRIBUTION_AUTHOR}(?:wrote|writes|schrieb(?: .{{1,80}})?|a écrit|escribió) ?: ?$"
_SENTENCE_END = r"""[.!?…]["'”“’»)\]]*+(?=[\s\xa0])|[。！？]"""
# Sentences with a combined length below this, such as "Thanks.", can match by chance.
_MIN_DISTINCTIVE_BYTES = 16
_SLOTS = 4096
_DEPTHS_PER_BAND = 64


def link_quotations(messages: DataFrame) -> DataFrame:
    """Thread messages (a chronologically increasing `message_id`, `role` and `text`) into conversations.

    Returns conversation_id (the root message's ID), turn, message_id, reply_to, role, and the text stripped of
    quotes and their attribution lines. Turns are numbered from 0, ordered by depth from the root, then by ID. Fenced
    code blocks are preserved, and their lines are never treated as quotes.

    A passage is a paragraph, line or sentence, normalized to ignore case, whitespace and `>`, so a quote may be
    trimmed and rewrapped as long as one passage stays intact. A quoted passage matches the latest earlier message
    that contains it unquoted; a boilerplate sentence in an otherwise unmatched quote does not count. A message's
    parent is the source matched at its shallowest matched quote level. Ties prefer a source that also contains the
    nested quote, then the greatest total matched length, then the longest matched passage, then the latest message.

    Null text is treated as empty, and a null role stays null. A message with no matched quote starts a conversation.
    Rows are deduplicated by ID, keeping the maximum (text, role). A row without an ID is a standalone message with
    null IDs. Other columns are ignored, and empty input produces empty output.
    """
    text = _remove_unprotected_matches(
        _CODE_BLOCK, _remove_characters(coalesce("text", lit("")), "\r"), _ATTRIBUTION
    )
    messages = messages.select(
        col("message_id").cast("long"), "role", text.alias("text")
    )
    messages_with_id = messages.where("message_id IS NOT NULL")
    min_id, max_id = messages_with_id.agg(
        F.min("message_id"), F.max("message_id")
    ).first()
    id_bucket = expr(f"message_id div {((max_id or 0) - (min_id or 0)) // _SLOTS + 1}")
    with ScratchTables(messages.sparkSession) as scratch:
        replies = scratch.save(
            _link_replies(scratch.save(_passages(messages_with_id)), id_bucket)
        )
        turns = materialize(
            _number_turns(
                _resolve_roots(replies, scratch).withColumn("slot", id_bucket), scratch
            )
        )

    unquoted_text = _remove_unprotected_matches(
        _CODE_BLOCK,
        _remove_unprotected_matches(_CODE_BLOCK, "text", _QUOTED_LINE),
        r"(?<=\n\n)\n++",
    )
    payload = struct(btrim(unquoted_text, lit(" \t\n")).alias("text"), "role")
    threaded = (
        messages_with_id.groupBy("message_id")
        .agg(F.max(payload).alias("said"))
        .join(turns, "message_id", "left")
    )
    standalone = messages.where("message_id IS NULL").select(payload.alias("said"))
    return threaded.unionByName(standalone, allowMissingColumns=True).select(
        coalesce("root", "message_id").alias("conversation_id"),
        coalesce("turn", lit(0)).alias("turn"),
        "message_id",
        "reply_to",
        "said.role",
        "said.text",
    )


def pack_conversations(turns: DataFrame, turns_per_row: int = 512) -> DataFrame:
    """Aggregate the output of `link_quotations` into conversation_id, part and an ordered `messages` array.

    A conversation with more than `turns_per_row` turns is split into multiple parts.
    """
    message = struct(
        "turn", "message_id", "reply_to", "role", col("text").alias("content")
    )
    keys = ["conversation_id", expr(f"turn div {turns_per_row}").alias("part")]
    conversations = turns.where("conversation_id IS NOT NULL").groupBy(*keys)
    standalone = turns.where("conversation_id IS NULL AND message_id IS NULL").select(
        *keys, array(message)
    )
    return conversations.agg(sort_array(collect_list(message)).alias("messages")).union(
        standalone
    )


def _remove_characters(text: Column, characters: str) -> Column:
    return reduce(lambda acc, character: replace(acc, lit(character)), characters, text)


def _remove_unprotected_matches(
    protected_pattern: str, text: Column | str, pattern: str
) -> Column:
    """Remove matches of `pattern` that are not inside a match of `protected_pattern`."""
    return regexp_replace(text, f"(?dm)({protected_pattern})|{pattern}", "$1")


def _passages(messages: DataFrame) -> DataFrame:
    """Return the hash, quote level and length of each passage, and of each paragraph combined with its nested quote.

    A sentence counts as a match only if at least `needed` bytes of its source are quoted.
    """

    def fingerprint_passage(passage: Column) -> Column:
        return struct(
            xxhash64(passage).alias("hash"), octet_length(passage).alias("length")
        )

    def parse_paragraph(paragraph: Column) -> Column:
        level = octet_length(paragraph) - octet_length(ltrim(paragraph, lit(">")))
        lines = split(_remove_characters(paragraph, ">\r"), "\n")
        paragraph_and_lines = array_distinct(
            array_prepend(lines, _remove_characters(paragraph, ">\r\n"))
        )
        sentences = array_remove(split(_remove_characters(paragraph, ">\n"), "\r"), "")
        passages = transform(
            array_union(paragraph_and_lines, sentences), fingerprint_passage
        )
        return struct(
            level.alias("level"),
            size(paragraph_and_lines).alias("wholes"),
            passages.alias("passages"),
        )

    def get_first_paragraph_hash(level: int) -> Column:
        return get(
            F.filter("paragraphs", lambda paragraph: paragraph["level"] == level), 0
        )["passages"][0]["hash"]

    # Carriage returns were already stripped, so they can delimit sentences. Insert them before removing spaces.
    delimited_text = regexp_replace(
        _remove_unprotected_matches(_CODE_BLOCK_WITHOUT_QUOTES, "text", _CODE_BLOCK),
        _SENTENCE_END,
        "$0\r",
    )
    paragraphs = regexp_extract_all(
        lower(_remove_characters(delimited_text, " \t\xa0")), lit(_PARAGRAPH), 0
    )
    # Wrapping the parse in explode stops the optimizer from inlining it into every expression that uses it.
    parsed = messages.select(
        "message_id",
        explode(array(transform(paragraphs, parse_paragraph))).alias("paragraphs"),
    )
    passages = (
        parsed.withColumn(
            "nested", array(get_first_paragraph_hash(1), get_first_paragraph_hash(2))
        )
        .select("message_id", "nested", inline("paragraphs"))
        .withColumn(
            "needed", expr(f"least({_MIN_DISTINCTIVE_BYTES}, passages[0].length div 2)")
        )
        .select(
            "message_id",
            "level",
            "nested",
            "wholes",
            "needed",
            posexplode("passages").alias("line", "own"),
        )
        .withColumn("needed", expr("if(line < wholes, 0, needed)"))
        .selectExpr(
            "message_id",
            "level",
            "needed",
            "own.*",
            "if(line = 0, get(nested, level), NULL) AS nested",
        )
    )
    hashes = expr(
        "if(nested IS NULL, array(hash), array(hash, xxhash64(hash, nested)))"
    )
    exploded_hashes = posexplode(hashes).alias("with_nested", "passage")
    return passages.select("message_id", "level", "length", "needed", exploded_hashes)


def _link_replies(passages: DataFrame, id_bucket: Column) -> DataFrame:
    """Return the parent (`reply_to`) of each message that has one.

    Passages can be heavily skewed: one may appear in a third of all messages. Its rows are therefore bucketed by ID
    range (`slot`), and the latest unquoted occurrence in earlier buckets is carried into each bucket that quotes it.
    """
    passages = passages.withColumn("slot", id_bucket)
    source_id = when(col("level") == 0, col("message_id"))
    bucket_stats = passages.groupBy("passage", "slot").agg(
        F.max(source_id).alias("latest"), F.max("level").alias("deepest")
    )
    preceding_buckets = (
        Window.partitionBy("passage")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = bucket_stats.withColumn(
        "message_id", F.max("latest").over(preceding_buckets)
    ).where("deepest > 0")
    carryover = carryover.where("message_id IS NOT NULL").selectExpr(
        "passage", "slot", "message_id", "0 AS level"
    )
    bucket_window = Window.partitionBy("passage", "slot").orderBy(
        "message_id", desc("level")
    )
    with_source = passages.unionByName(carryover, allowMissingColumns=True).withColumn(
        "source", F.max(source_id).over(bucket_window)
    )
    candidates = with_source.where("level > 0 AND source IS NOT NULL").groupBy(
        "message_id", "level", "source"
    )
    length_aggs = [
        F.sum("length").alias("length"),
        F.max("length").alias("longest"),
        F.min("needed").alias("needed"),
    ]
    candidates = candidates.agg(
        F.max("with_nested").alias("with_nested"), *length_aggs
    ).where("length >= needed")
    best_match = F.max(
        struct(
            (-col("level")).alias("shallowness"),
            "with_nested",
            "length",
            "longest",
            "source",
        )
    )
    return candidates.groupBy("message_id").agg(best_match["source"].alias("reply_to"))


def _resolve_roots(replies: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add each reply's `root` and `depth` by pointer jumping, which doubles the distance covered per iteration."""
    replies = replies.withColumns(
        {"root": col("reply_to"), "depth": lit(1).cast("long")}
    )
    while True:
        root_counts = replies.groupBy("root").agg(count("*").alias("size"))
        root_updates = root_counts.join(
            replies.selectExpr(
                "message_id AS root", "root AS higher", "depth AS steps"
            ),
            "root",
        )
        root_updates, has_updates = scratch.save_and_test(root_updates, "true")
        if not has_updates:
            return replies
        joined = join_groups(replies, root_updates, ["root"], "message_id", "left")
        update_exprs = [
            "coalesce(higher, root) AS root",
            "depth + coalesce(steps, 0) AS depth",
        ]
        replies = scratch.save(
            joined.selectExpr("message_id", "reply_to", *update_exprs)
        )


def _number_turns(replies: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Rank replies within each conversation by depth and ID.

    Offsets come from cumulative counts per depth band, then per depth and ID bucket, so no single task has to
    process an entire conversation.
    """
    replies = replies.withColumns(
        {"band": expr(f"depth div {_DEPTHS_PER_BAND}"), "turn": lit(0)}
    )
    keys = ["root"]
    for subgroup_keys in (["band"], ["depth", "slot"]):
        offset = F.sum("size").over(
            Window.partitionBy(*keys).orderBy(*subgroup_keys)
        ) - col("size")
        keys = keys + subgroup_keys
        group_offsets = scratch.save(
            replies.groupBy(*keys)
            .agg(count("*").alias("size"))
            .withColumn("before", offset)
        )
        replies = join_groups(replies, group_offsets, keys, "message_id")
        replies = replies.withColumn("turn", col("turn") + col("before")).drop(
            "size", "before"
        )
    turn = col("turn") + row_number().over(
        Window.partitionBy(*keys).orderBy("message_id")
    )
    return replies.select("message_id", "reply_to", "root", turn.alias("turn"))
