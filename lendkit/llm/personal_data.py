"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

Everything is a column expression, so the work stays in Spark's own engine.
Patterns are possessive, which keeps them linear on long runs of one kind of
character; ``\\G`` lets a match begin right after the one before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.llm.columns import bound, own_columns, set_aside
from lendkit.sources.tables import read_table


@dataclass(frozen=True)
class Kind:
    """A pattern, how its matches are confirmed, and words that make them likelier."""

    name: str
    pattern: str
    check: str
    context: str


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "none", "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+", "parts", "ip|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){11,}+", "luhn", "card|visa|mastercard|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "digits", "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "mod97", "iban|account|bank|konto"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"
CONTEXT_CHARS = 40
BLOCK = 200


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def worth(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (i % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number's letters and digits leave the remainder 1 (ISO 7064)."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _confirmed(value: Column, check: str) -> Column:
    if check == "parts":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if check == "luhn":
        return F.length(_digits(value)).between(12, 19) & luhn_valid(_digits(value))
    if check == "digits":
        return F.length(_digits(value)).between(9, 15)
    if check == "mod97":
        return mod97_valid(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed matches of one kind as structs; places are code points, ends exclusive."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # Texts between matches have the lengths that place them.
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("value"), g.alias("gap"), (F.length(m) + F.length(g)).alias("size")))
    spans = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"

    def add(state: Column, x: Column) -> Column:
        end = state["at"] + x["size"]
        span = F.struct((end - F.length(x["value"])).alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def block(matches: Column, first: Column) -> Column:
        begin = F.aggregate(F.slice(matches, F.lit(1), first), F.lit(0), lambda n, x: n + x["size"])
        return F.aggregate(F.slice(matches, first + 1, F.lit(BLOCK)), F.struct(begin.alias("at"), F.array().cast(spans).alias("spans")), add, lambda s: s["spans"])

    # Placed block by block: one growing array would be copied for every match.
    placed = bound(F.filter(pairs, lambda x: x["value"].isNotNull()), lambda m: F.flatten(F.transform(F.sequence(F.lit(0), F.size(m), F.lit(BLOCK)), lambda first: block(m, first))))
    kept = F.filter(placed, lambda s: _confirmed(s["value"], kind.check))
    proven = 0.6 if kind.check in ("none", "digits") else 0.8

    def score(s: Column) -> Column:
        before = F.substr(text, F.greatest(s["start"] + 1 - CONTEXT_CHARS, F.lit(1)), F.least(s["start"], F.lit(CONTEXT_CHARS)))
        return F.when(F.lower(before).rlike(rf"\b(?:{kind.context})"), proven + 0.2).otherwise(proven)

    scored = F.transform(kept, lambda s: s.withField("score", score(s)))
    return F.when(text.rlike(kind.pattern), scored).otherwise(F.array().cast(spans[:-2] + ",score:double>>"))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``personal_data``, an array of spans ordered by start and kind.

    A span has ``start, rank, end, kind, value, score``. Null and empty texts
    have none; other columns are kept, except an earlier ``personal_data``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("personal_data", F.array_sort(F.concat(*[_spans(text, i, k) for i, k in enumerate(kinds)])))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are covered once."""
    def add(state: Column, s: Column) -> Column:
        piece = F.concat(F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(spans, begin, add, lambda s: F.concat(F.array_join(s["out"], ""), F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, the places, and a digest of them."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(spans).alias("spans"), F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"))


def redact_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind.

    All rows and columns stay, repeated ones too, and null and empty texts are
    left as they are. A column ``n_chars`` is brought up to date where there is one.
    """
    found = find_personal_data(set_aside(docs)).withColumn("text", redacted(F.col("text"), F.col("personal_data")))
    clean = found.select(*own_columns(docs))
    if "n_chars" not in docs.columns:
        return clean
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))
