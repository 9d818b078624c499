"""Turn XML row records into typed post, comment and user columns.

Each value must be one well-formed XML element, usually ``<row .../>``.  Spark's
``from_xml`` decodes the attributes (entities included) in permissive mode and
reports values it cannot parse in a corrupt-record column; attribute values
are read as text and converted here, so that a bad number or date can be told
apart from an absent attribute.  Absent attributes get fixed defaults: -1 for
numbers (0 for a comment's post id), ``N/A`` for texts and 0001-01-01 for
dates.

Every parse yields one DataFrame holding both the typed columns and a
``reject_reason``; ``accepted`` and ``rejected`` split it, so each value is
either parsed or quarantined, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone import schemas as S
from forumtone.functions.timestamps import event_timestamp, missing_timestamp

CORRUPT = "_corrupt_record"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # Attribute text is kept verbatim, surrounding spaces included.
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
}

ATTRIBUTE = r"""\s+[^\s<>/="']++\s*=\s*(?:"[^"<]*+"|'[^'<]*+')"""

# One element from its start tag to its end, with no end tag of its name inside;
# nothing may follow it.  Whether it is well-formed inside is for the XML parser to say.
SINGLE_ELEMENT = (r"""^<([^\s<>/="'!?]++)(?:""" + ATTRIBUTE
                  + r""")*+\s*(?:/>|>[^<]*+(?:<(?!/\1[\s>])[^<]*+)*+</\1\s*>)\z""")

# What may hold an end tag of that name in a single element: another element, a comment or character data.
NESTED_ELEMENT = r"""(?s)^<([^\s<>/="'!?]++)(?:""" + ATTRIBUTE + r""")*+\s*>.*</\1\s*>\z"""
NO_ELEMENT = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
TAG = r"""<[^\s<>"'!?]++(?:"[^"]*+"|'[^']*+'|[^"'<>])*+>"""

# What nearly all values are: one empty element whose attributes stand in double quotes.
# ``{names}`` are never spelled with other upper and lower case in it.  A well-formed value
# of this form needs no further look.
PLAIN_ELEMENT = (r"""^[ \t\r\n]*<[^\s<>/="'!?]+(?:\s+(?!(?!(?:{names})=)(?i:{names})=)[^\s<>/="']+="[^"]*")*+\s*/>[ \t\r\n]*\z""")

# An integer attribute: optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

POST_ATTRIBUTES = [
    "Id", "PostTypeId", "ParentId", "CreationDate", "Score", "ViewCount", "Title", "Body",
    "OwnerUserId", "Tags", "AnswerCount", "CommentCount", "FavoriteCount",
]
POST_INTEGERS = ["Id", "PostTypeId", "ParentId", "Score", "ViewCount", "OwnerUserId",
                 "AnswerCount", "CommentCount", "FavoriteCount"]

COMMENT_ATTRIBUTES = ["Id", "PostId", "Score", "Text", "CreationDate", "UserId"]
COMMENT_INTEGERS = ["Id", "PostId", "UserId"]

USER_ATTRIBUTES = ["Id", "DisplayName", "Location"]


def _schema(attributes: list[str]) -> T.StructType:
    fields = [T.StructField(f"_{a}", T.StringType(), True) for a in attributes]
    fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(fields)


def _without_other_cases(value: Column, names: list[str]) -> Column:
    """``value`` without attributes that differ from one of ``names`` in case only.

    XML names are case-sensitive, but ``from_xml`` matches them to columns by
    the session's rule, which usually isn't.
    """
    known = "|".join(names)
    other_case = rf"\s+(?!(?:{known})[\s=])(?i:{known})[\s=]"
    kept = rf"(?!{other_case}){ATTRIBUTE}"
    found = value.rlike(rf"^<[^\s<>/]++(?:{kept})*+{other_case}")
    return F.when(found, F.regexp_replace(value, f"({kept})|{ATTRIBUTE}", "$1")).otherwise(value)


def _single_element(value: Column) -> Column:
    """Whether a value whose first element is well-formed holds nothing behind it."""
    tags = F.regexp_extract_all(F.regexp_replace(value, NO_ELEMENT, ""), F.lit(TAG), F.lit(0))

    def depth(open_: Column, tag: Column) -> Column:
        change = F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        return F.when(open_ > 0, open_ + change).otherwise(-1)  # a tag behind the end of the first element

    nested = value.rlike(NESTED_ELEMENT) & (F.aggregate(F.slice(tags, 2, F.greatest(F.size(tags), F.lit(1))), F.lit(1), depth) == 0)
    return F.coalesce(F.when(value.rlike(SINGLE_ELEMENT), True).otherwise(nested), F.lit(False))


def parse_xml(df: DataFrame, attributes: list[str], value: str = "value") -> DataFrame:
    """Add one STRING column per attribute (``a_<name>``) and ``xml_ok``.

    The struct is expanded through a generator so that ``from_xml`` runs once
    per value even when later filters and projections refer to many fields.
    ``ParentId`` is also read from the ``ParentID`` spelling: with the
    default case-insensitive resolution one field matches both, and in a
    case-sensitive session both spellings are declared and coalesced.
    """
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    extra = ["ParentID"] if case_sensitive and "ParentId" in attributes else []
    names = attributes + ["ParentID"] if "ParentId" in attributes else attributes
    plain = F.col("__plain")
    read = F.when(plain, F.col(value)).otherwise(_without_other_cases(F.col(value), names))
    parsed = F.from_xml(read, _schema(attributes + extra), XML_OPTIONS)
    keep = [c for c in df.columns]
    marked = df.withColumn("__plain", F.col(value).rlike(PLAIN_ELEMENT.replace("{names}", "|".join(names))))
    exploded = marked.select(*keep, "__plain", F.inline(F.array(parsed)))
    trimmed = F.trim(F.col(value), F.lit(" \t\r\n"))
    ok = F.col(CORRUPT).isNull() & F.when(plain, True).otherwise(_single_element(trimmed))

    def field(a: str) -> Column:
        if a == "ParentId" and extra:
            return F.coalesce(F.col("_ParentId"), F.col("_ParentID"))
        return F.col(f"_{a}")

    return exploded.select(
        *keep,
        *[field(a).alias(f"a_{a}") for a in attributes],
        ok.alias("xml_ok"),
    )


def _integer_ok(col: Column, width: str = "bigint") -> Column:
    return col.isNull() | (col.rlike(INTEGER_TEXT) & col.try_cast(width).isNotNull())


def _integer(col: Column, default: int, width: str = "bigint") -> Column:
    return F.coalesce(col.try_cast(width), F.lit(default).cast(width))


def _date_ok(col: Column) -> Column:
    return col.isNull() | event_timestamp(col).isNotNull()


def _date(col: Column) -> Column:
    return F.when(col.isNull(), missing_timestamp()).otherwise(event_timestamp(col))


def _text(col: Column) -> Column:
    return F.coalesce(col, F.lit(S.MISSING_TEXT))


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failed check's message, or NULL when every check passes."""
    expr = F.when(~F.col("xml_ok"), F.lit("not one well-formed XML row element"))
    for ok, message in checks:
        expr = expr.when(~ok, F.lit(message))
    return expr


def _converted(x: DataFrame, carried: list[str], columns: list[Column], checks: list[tuple[Column, str]]) -> DataFrame:
    """``carried`` and the converted columns, with a ``reject_reason`` by ``checks``.

    They come from a generator, so that a filter by ``reject_reason`` doesn't check and convert every value again.
    """
    return x.select(*carried, F.inline(F.array(F.struct(*columns, _reason(checks).alias("reject_reason")))))


def parse_posts(rows: DataFrame, value: str = "value") -> DataFrame:
    """Typed post columns and a ``reject_reason`` for every value.

    Columns of ``rows`` other than ``value`` (such as ``origin``) are carried
    through.  Texts stay uncleaned.
    """
    x = parse_xml(rows, POST_ATTRIBUTES, value)
    a = {name: F.col(f"a_{name}") for name in POST_ATTRIBUTES}
    checks = [(_integer_ok(a[n]), f"{n} is not an integer") for n in POST_INTEGERS]
    checks.append((_date_ok(a["CreationDate"]), "CreationDate is not a valid date"))
    return _converted(x, rows.columns, [
        F.lit(S.POST_KEY).alias("rowKey"),
        _integer(a["Id"], S.MISSING_NUMBER).alias("postId"),
        _integer(a["PostTypeId"], S.MISSING_NUMBER).alias("postTypeId"),
        _integer(a["ParentId"], S.MISSING_NUMBER).alias("parentId"),
        _date(a["CreationDate"]).alias("creationDateTime"),
        _integer(a["Score"], S.MISSING_NUMBER).alias("score"),
        _integer(a["ViewCount"], S.MISSING_NUMBER).alias("viewCount"),
        _text(a["Title"]).alias("title"),
        _text(a["Body"]).alias("body"),
        _integer(a["OwnerUserId"], S.MISSING_NUMBER).alias("ownerUserId"),
        _text(a["Tags"]).alias("tags"),
        _integer(a["AnswerCount"], S.MISSING_NUMBER).alias("answerCount"),
        _integer(a["CommentCount"], S.MISSING_NUMBER).alias("commentCount"),
        _integer(a["FavoriteCount"], S.MISSING_NUMBER).alias("favoriteCount"),
    ], checks)


def parse_comments(rows: DataFrame, value: str = "value") -> DataFrame:
    """Typed comment columns and a ``reject_reason`` for every value."""
    x = parse_xml(rows, COMMENT_ATTRIBUTES, value)
    a = {name: F.col(f"a_{name}") for name in COMMENT_ATTRIBUTES}
    checks = [(_integer_ok(a[n]), f"{n} is not an integer") for n in COMMENT_INTEGERS]
    checks.insert(2, (_integer_ok(a["Score"], "int"), "Score is not a 32-bit integer"))
    checks.append((_date_ok(a["CreationDate"]), "CreationDate is not a valid date"))
    return _converted(x, rows.columns, [
        F.lit(S.COMMENT_KEY).alias("rowKey"),
        _integer(a["Id"], S.MISSING_NUMBER).alias("commentId"),
        _integer(a["PostId"], S.MISSING_COMMENT_POST_ID).alias("postId"),
        _integer(a["Score"], S.MISSING_NUMBER, "int").alias("score"),
        _text(a["Text"]).alias("text"),
        _date(a["CreationDate"]).alias("creationDate"),
        _integer(a["UserId"], S.MISSING_NUMBER).alias("userId"),
    ], checks)


def parse_users(rows: DataFrame, value: str = "value") -> DataFrame:
    """Typed user records: Id (BIGINT), DisplayName, Location, ``reject_reason``.

    An absent attribute is NULL and an empty one the empty string; text is
    entity-decoded and otherwise kept as written.
    """
    x = parse_xml(rows, USER_ATTRIBUTES, value)
    carried = [c for c in rows.columns]
    reason = _reason([(_integer_ok(F.col("a_Id")), "Id is not an integer")])
    return x.select(
        *carried,
        F.col("a_Id").try_cast("bigint").alias("Id"),
        F.col("a_DisplayName").alias("DisplayName"),
        F.col("a_Location").alias("Location"),
        reason.alias("reject_reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows whose value parsed, without the ``reject_reason`` column."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed: DataFrame, origin: str = "origin", value: str = "value") -> DataFrame:
    """Quarantined values as (origin, raw, reason)."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        F.col(origin).alias("origin"),
        F.col(value).alias("raw"),
        F.col("reject_reason").alias("reason"),
    )
