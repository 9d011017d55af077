"""Extract plain text from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, trim

# Opening and closing delimiters for each type of markup.
SCRIPT = ("<script", "</script>")
STYLE = ("<style", "</style>")
COMMENT = ("<!--", "-->")
TAG = ("<", ">")

# Markup removal passes, in order. The first strips scripts and styles together, left to right. It stops
# at the first unclosed block, so the next two passes strip any remaining blocks of the other type.
PASSES = ([SCRIPT, STYLE], [SCRIPT], [STYLE], [COMMENT], [TAG])

# HTML entities to decode. The ampersand comes last to avoid double decoding.
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}


def html_text(html: Column) -> Column:
    """Extract the text of an HTML page as a single line. Unclosed markup is left unchanged."""
    text = html
    for delimiters in PASSES:
        closed_pattern = "|".join(
            f"{opener}.*?{closer}" for opener, closer in delimiters
        )
        # An unclosed delimiter captures the rest of the page, which is written back unchanged. Otherwise
        # every later opening delimiter would rescan it, taking quadratic time on malformed pages.
        unclosed_pattern = "|".join(f"{opener}.*" for opener, _ in delimiters)
        text = regexp_replace(
            text, f"(?is)(?=<)(?:{closed_pattern}|({unclosed_pattern}))", "$1 "
        )
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    # Collapse whitespace, skipping single spaces: they are by far the most common and need no replacement.
    return trim(regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))
