"""Conversations of many layouts brought into one training format.

A record's layout is known by a fingerprint: the hash of the field paths it
uses. Each known fingerprint has a declarative mapping to turns of role and
text. The format marks turns with control strings; where texts hold such a
string themselves it is escaped, so formatted text can be read back exactly.
All steps are column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


@dataclass(frozen=True)
class ListLayout:
    """Turns in a list: the list's field, its role and text fields, and other names of roles."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [self.items, f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"]

    def schema(self) -> str:
        return f"`{self.items}` array<struct<`{self.role}`:string,`{self.text}`:string>>"

    def turns(self, record: Column) -> Column:
        """Turns of a record given as a struct."""
        def turn(x: Column) -> Column:
            role = x[self.role]
            for name, known in self.roles.items():
                role = F.when(x[self.role] == name, known).otherwise(role)
            return _turn(role, x[self.text])

        return F.transform(record[self.items], turn)


@dataclass(frozen=True)
class FlatLayout:
    """One exchange in top-level fields: those of the question, in order, and that of the answer."""

    question: tuple[str, ...]
    answer: str

    def paths(self) -> list[str]:
        return [*self.question, self.answer]

    def schema(self) -> str:
        return ", ".join(f"`{f}` string" for f in self.paths())

    def turns(self, record: Column) -> Column:
        """Turns of a record given as a struct."""
        asked = F.array_join(F.filter(F.array(*[record[f] for f in self.question]), lambda x: x != ""), "\n\n")
        return F.array(_turn(F.lit("user"), asked), _turn(F.lit("assistant"), record[self.answer]))


LAYOUTS = (
    ListLayout("messages", "role", "content"),
    ListLayout("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    FlatLayout(("instruction", "input"), "output"),
    FlatLayout(("instruction",), "output"),
    FlatLayout(("prompt",), "completion"),
    FlatLayout(("prompt",), "response"),
    FlatLayout(("question",), "answer"),
)

#: Without it, a record with a string of over 20 million characters would be null.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

ESCAPE = "\x1b"
OPEN, CLOSE, OPEN_LEARNED, CLOSE_LEARNED = "[INST]", "[/INST]", "<s>", "</s>"
#: What each string becomes inside a role or text; the escape character comes first.
ESCAPED = {ESCAPE: ESCAPE + "e", OPEN: ESCAPE + "0", CLOSE: ESCAPE + "1", OPEN_LEARNED: ESCAPE + "2", CLOSE_LEARNED: ESCAPE + "3"}


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column, layouts: tuple[ListLayout | FlatLayout, ...] = LAYOUTS) -> Column:
    """Hash of the sorted field paths of a JSON record, of those that any layout uses."""
    lists = sorted({x.items for x in layouts if isinstance(x, ListLayout)})
    known = sorted({p for x in layouts for p in x.paths()})
    paths = [F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))]
    for name in lists:
        keys = F.map_keys(F.get(F.from_json(record, f"`{name}` array<map<string,string>>", ANY_LENGTH)[name], F.lit(0)))
        paths.append(F.coalesce(_prefixed(keys, f"{name}[]."), F.array().cast("array<string>")))
    return _path_hash(F.array_intersect(F.concat(*paths), F.array(*map(F.lit, known))))


def _path_hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "|"))


def _mapped(found: Column, turns: list[tuple[ListLayout | FlatLayout, Column]]) -> Column:
    """The turns of the layout that has the fingerprint found; null without one."""
    chosen = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout, own in reversed(turns):
        chosen = F.when(found == _path_hash(F.array(*map(F.lit, layout.paths()))), own).otherwise(chosen)
    return chosen


def _prefixed(keys: Column, prefix: str) -> Column:
    return F.transform(keys, lambda k: F.concat(F.lit(prefix), k))


def canonical_turns(record: Column, layouts: tuple[ListLayout | FlatLayout, ...] = LAYOUTS) -> Column:
    """Turns (role, text) of a JSON record of any known layout; null for other records."""
    return _mapped(fingerprint(record, layouts), [(x, x.turns(F.from_json(record, x.schema(), ANY_LENGTH))) for x in layouts])


def column_turns(rows: DataFrame, layouts: tuple[ListLayout | FlatLayout, ...] = LAYOUTS) -> Column:
    """Turns (role, text) of each row of a table, whose columns may serve several layouts.

    A row's fingerprint covers the columns that are not null in it. Rows of no
    known layout give null.
    """
    column_of = {c.name: c.name for c in rows.schema}
    for column in rows.schema:
        if isinstance(column.dataType, ArrayType) and isinstance(column.dataType.elementType, StructType):
            column_of |= {f"{column.name}[].{name}": column.name for name in column.dataType.elementType.names}
    known = sorted({p for x in layouts for p in x.paths()} & set(column_of))
    used = F.array_compact(F.array(*[F.when(F.col(column_of[p]).isNotNull(), p) for p in known]))
    record = F.struct(*sorted({column_of[p] for p in known}))
    return _mapped(_path_hash(used), [(x, x.turns(record)) for x in layouts if set(x.paths()) <= set(known)])


def _escape(text: Column) -> Column:
    for plain, code in ESCAPED.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPED.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def formatted(turns: Column) -> Column:
    """One text of all turns; those of the assistant stand between the marks that training learns from."""
    def one(t: Column) -> Column:
        learned = t["role"] == "assistant"
        # A line feed ends the role, so one inside it is escaped as well.
        role = F.replace(_escape(t["role"]), F.lit("\n"), F.lit(ESCAPE + "n"))
        marks = [F.when(learned, a).otherwise(b) for a, b in ((OPEN_LEARNED, OPEN), (CLOSE_LEARNED, CLOSE))]
        return F.concat(marks[0], role, F.lit("\n"), _escape(t["text"]), marks[1])

    return F.array_join(F.transform(turns, one), "")


def read_back(text: Column) -> Column:
    """Turns of a formatted text: role, text, and whether training learns the text."""
    ends = "|".join(re.escape(x) for x in (CLOSE, CLOSE_LEARNED))

    def one(t: Column) -> Column:
        learned = t.startswith(OPEN_LEARNED)
        body = F.substr(t, F.when(learned, len(OPEN_LEARNED)).otherwise(len(OPEN)) + 1)
        role = F.substring_index(body, "\n", 1)
        own = F.substr(body, F.length(role) + 2)
        return F.struct(_unescape(F.replace(role, F.lit(ESCAPE + "n"), F.lit("\n"))).alias("role"), _unescape(own).alias("text"), learned.alias("learned"))

    return F.transform(F.filter(F.split(text, ends, -1), lambda t: t != ""), one)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Formatted text per conversation of a table with one row per turn.

    Reads ``conv_id, turn, role, text``; returns ``conv_id, formatted``. Turns
    are ordered by ``turn``, then role and text; repeated rows are turns of
    their own, null roles and texts are empty, and rows without ``conv_id``
    form one conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("messages"))
    return grouped.select("conv_id", column_turns(grouped).alias("turns")).select("conv_id", formatted(F.col("turns")).alias("formatted"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Turns, learned text and length of every formatted conversation, read back from its text."""
    read = format_conversations(rows).select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_back(F.col("formatted")).alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
