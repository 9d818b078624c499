"""Column expressions that clean forum text and split it into tokens.

Every function takes and returns a ``Column`` built from Spark's own string
functions, so cleaning runs inside whole-stage code generation on the
executors and works the same in batch and streaming plans.

The cleaners reproduce a deliberately lossy set of rules.  They were written
against text that still carried XML escapes, so each cleaner first re-escapes
the decoded text (ampersand first) and then works on the entities:

* ``clean_body`` deletes every ``&lt;...&gt;`` span that stays on one line,
  collapses whitespace, turns ``&quot;`` into an apostrophe and drops ``&amp;``;
* ``clean_text`` (titles and comments) keeps markup as escaped text;
* ``clean_tags`` flattens ``<a><b>`` into ``"a b "``.

None of them trims, so leading and trailing spaces survive.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set used by every rule: space, tab, LF, VT, FF and CR.
# Java's ``\s`` is exactly this set.
WHITESPACE_RUN = r"\s+"

# A run that isn't one space already.  Most are, and replacing them would take far longer than skipping them.
UNEVEN_WHITESPACE = r"\s(?:\s+|(?<! ))"

# A markup span: ``&lt;``, at least one character that is not a line
# terminator, then the nearest ``&gt;``.  Java's ``.`` excludes LF, CR,
# U+0085, U+2028 and U+2029, which is the line-terminator set of the rule.
MARKUP_SPAN = r"&lt;.+?&gt;"

# Everything a token may not contain once the text is split on whitespace:
# characters other than ASCII letters and underscore.  Whitespace is kept so
# that the split still sees the original boundaries.
# The letters are written out, since Java looks such a set up in a table and tries ranges one by one.
NON_TOKEN_CHARS = rf"[^{string.ascii_letters}_ \t\n\x0B\f\r]+"


def _lit(value: str) -> Column:
    return F.lit(value)


def escape_markup(col: Column) -> Column:
    """Escape ``&``, ``<``, ``>`` and ``"`` as XML entities, ampersand first."""
    out = F.replace(col, _lit("&"), _lit("&amp;"))
    out = F.replace(out, _lit("<"), _lit("&lt;"))
    out = F.replace(out, _lit(">"), _lit("&gt;"))
    return F.replace(out, _lit('"'), _lit("&quot;"))


def collapse_whitespace(col: Column) -> Column:
    """Replace each run of space, tab, LF, VT, FF or CR by one space."""
    return F.regexp_replace(col, UNEVEN_WHITESPACE, " ")


def clean_body(col: Column) -> Column:
    """Strip markup from an HTML post body, keeping the text between tags."""
    out = F.regexp_replace(escape_markup(col), MARKUP_SPAN, "")
    out = collapse_whitespace(out)
    out = F.replace(out, _lit("&quot;"), _lit("'"))
    return F.replace(out, _lit("&amp;"), _lit(""))


def clean_text(col: Column) -> Column:
    """Normalize a title or a comment text; markup stays as escaped text."""
    out = F.replace(escape_markup(col), _lit("&quot;"), _lit("'"))
    out = collapse_whitespace(out)
    return F.replace(out, _lit("&amp;"), _lit(""))


def clean_tags(col: Column) -> Column:
    """Flatten ``<a><b>`` into ``"a b "``; the trailing space is kept."""
    out = F.replace(escape_markup(col), _lit("&lt;"), _lit(""))
    out = F.replace(out, _lit("&gt;"), _lit(" "))
    return collapse_whitespace(out)


def tokenize(col: Column) -> Column:
    """Split cleaned text into lower-case ASCII word tokens.

    Pieces are separated by whitespace runs; inside a piece every character
    that is not an ASCII letter or underscore is deleted (so ``top-notch``
    becomes ``topnotch`` and digits vanish), and empty pieces are dropped.
    Order and repeats are kept.  A NULL text gives NULL.
    """
    letters = F.lower(F.regexp_replace(col, NON_TOKEN_CHARS, ""))
    return F.array_remove(F.split(letters, WHITESPACE_RUN), "")


def split_tags(col: Column) -> Column:
    """The individual tags of a cleaned tags string.

    Empty pieces and the ``N/A`` placeholder of a post without tags are left
    out; tags keep their case and symbols.
    """
    pieces = F.split(col, " ")
    return F.filter(pieces, lambda t: (t != "") & (t != "N/A"))
