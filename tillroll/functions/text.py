"""Text normalisation for cases that Spark's ``trim``, ``lpad`` and ``initcap`` do not handle."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Match cased letters and spaces, up to and including the first other character. Java regexes
# match explicitly listed characters much faster than Unicode properties, so try those first.
_PLAIN = f"{string.ascii_letters} "
_WORD_RUN = rf"(?s)(?=.)[{_PLAIN}]*[{_PLAIN}\p{{IsLowercase}}\p{{IsUppercase}}\p{{IsTitlecase}}]*.?"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``, after any leading sign. Longer text is not truncated."""
    first_char = F.substring(text, 1, 1)
    rest = F.substring(text, 2, width)
    return (
        F.when(F.length(text) >= width, text)
        .when(
            first_char.isin("+", "-"),
            F.concat(first_char, F.lpad(rest, width - 1, "0")),
        )
        .otherwise(F.lpad(text, width, "0"))
    )


def title_case(text: Column) -> Column:
    """Lowercase letters that follow a cased letter and capitalise the rest, e.g. ``X-Large 3D``.

    ``initcap`` only treats spaces as word boundaries, so the text is first split after each
    non-space uncased character. Most names contain no such character and skip the split.
    """
    segments = F.regexp_extract_all(text, F.lit(_WORD_RUN), 0)
    title_cased = F.array_join(
        F.transform(segments, lambda segment: F.initcap(segment)), ""
    )
    return F.when(text.rlike(rf"^[{_PLAIN}]*+\z"), F.initcap(text)).otherwise(
        title_cased
    )
