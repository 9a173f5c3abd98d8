"""Take the values of personal fields out of JSON bodies and leave every other character alone.

Parsing a body and writing it again would change its spacing, escapes and numbers.  These
expressions scan the text instead, once from left to right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERSONAL_FIELDS = ("email", "displayName")
TEXT = r'"(?:[^"\\\x00-\x1F]++|\\.)*+"'
BLANKS = r"[ \t\n\r]*+"
NUMBER_OR_WORD = rf"(?:-?[0-9][0-9.eE+-]*+|true|false|null)(?!{BLANKS}:)"
# What a JSON text consists of; whether its parts stand in a legal order is left to Spark's parser.
JSON_PARTS = rf"^(?:[ \t\n\r{{}}\[\]:,]++|{TEXT}|{NUMBER_OR_WORD})*+$"


def is_json_object(body: Column) -> Column:
    """Whether a text is exactly one JSON object, with repeated keys allowed.

    Spark's functions stop at the end of the first value.  Text behind it can close one of the
    two brackets put around the body here, but not both.
    """
    one = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"a":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(body.rlike(rf"^{BLANKS}\{{") & body.rlike(JSON_PARTS) & one & inside, F.lit(False))


def _key(names: tuple[str, ...]) -> str:
    """Pattern of the given keys with their colon; any letter may be written as an escape."""
    def letter(c: str) -> str:
        digits = "".join(f"[{d}{d.upper()}]" if d.isalpha() else d for d in f"{ord(c):04x}")
        return rf"(?:{c}|\\u{digits})"
    return rf'"(?:{"|".join("".join(map(letter, name)) for name in names)})"{BLANKS}:{BLANKS}'


def _without_nested(body: Column, key: str) -> Column:
    """The body with the value of every ``key`` replaced, whatever is nested in it.

    One pass over the parts of the text follows how deep they lie and notes from which part to
    which a value goes; the text is then put together from what lies between.
    """
    parts = F.regexp_extract_all(body, F.lit(rf'{key}|{TEXT}|[{{}}\[\]]|[^"{{}}\[\]]++'), F.lit(0))
    is_key = rf"^{key}$"
    start = F.expr("named_struct('at', 0, 'depth', 0, 'from', 0, 'level', 0, 'cuts', cast(array() as array<struct<a: int, b: int>>))")

    def step(s: Column, part: Column) -> Column:
        at = s["at"] + 1
        depth = s["depth"] + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
        open_, ends = s["from"] > 0, depth == s["level"]
        begins = ~open_ & part.rlike(is_key)
        return F.struct(at.alias("at"), depth.alias("depth"),
                        F.when(begins, at + 1).when(open_ & ends, 0).otherwise(s["from"]).alias("from"),
                        F.when(begins, depth).otherwise(s["level"]).alias("level"),
                        F.when(open_ & ends, F.concat(s["cuts"], F.array(F.struct(s["from"].alias("a"), at.alias("b"))))).otherwise(s["cuts"]).alias("cuts"))

    def rebuilt(parts: Column, cuts: Column) -> Column:
        def piece(cut: Column, i: Column) -> Column:
            after = F.when(i == 0, 0).otherwise(F.get(cuts, i - 1)["b"])
            value = F.element_at(parts, cut["b"])
            # A number or word comes with what follows it, up to the next text or bracket.
            rest = F.when(value.rlike(r'^["}\]]'), "").otherwise(F.regexp_replace(value, r"^[^ \t\n\r,]++", ""))
            return F.concat(F.array_join(F.slice(parts, after + 1, cut["a"] - after - 1), ""), F.lit("null"), rest)
        last = F.coalesce(F.get(cuts, F.size(cuts) - 1)["b"], F.lit(0))
        return F.concat(F.array_join(F.transform(cuts, piece), ""), F.array_join(F.slice(parts, last + 1, F.size(parts) - last), ""))

    # ``transform`` over one element names the result of the scan, so that it runs once.
    scan = F.transform(F.array(F.struct(parts.alias("parts"))), lambda p: F.struct(p["parts"].alias("parts"), F.aggregate(p["parts"], start, step)["cuts"].alias("cuts")))
    return F.element_at(F.transform(scan, lambda s: rebuilt(s["parts"], s["cuts"])), 1)


def redacted(body: Column, names: tuple[str, ...] = PERSONAL_FIELDS) -> Column:
    """``body`` with the value of each key in ``names`` replaced by null, at any depth.

    Null when the body is not one JSON object, since personal data in it can't be located.
    """
    key = _key(names)
    # From the end of the last match, pass over whole texts up to the next key.
    before = rf'\G((?:[^"]++|(?!{key}){TEXT})*+{key})'
    plain = F.regexp_replace(body, rf"{before}(?:{TEXT}|[^ \t\n\r,\"{{}}\[\]]++)", "$1null")
    nested = body.rlike(rf"{key}[\[{{]")
    return F.when(is_json_object(body), F.when(nested, _without_nested(body, key)).otherwise(plain))
