"""Review text expressions, all JVM-side (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from review texts: full-width comma, comma, full-width and
# half-width parentheses, full-width exclamation mark, half-width question mark,
# no-break space, line feed, the digit 1, the fillers 的 and 了, the object
# replacement character and the clapping-hands emoji.
NOISE_CHARACTERS = "，,（）()！?" + "\u00a0\n" + "1的了" + "\ufffc\U0001F44F"

# Filler used to pad token lists and joined token text.
PAD_TOKEN = "的"

# Keyword grades, tested in this order; the first keyword contained decides.
# 非常好 can never be reached because 好 is tested before it.
KEYWORD_GRADES = [("差", 0), ("干净", 3), ("好", 4), ("非常好", 5), ("但是", 1)]
DEFAULT_GRADE = 2

# Runs of Han characters, or runs of other letters and decimal digits.
_TOKEN_RUN = r"(\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+)"


def clean_text(text: Column) -> Column:
    """Remove every noise character; everything else stays in order."""
    return F.translate(text, NOISE_CHARACTERS, "")


def tokenize(clean: Column) -> Column:
    """Tokens: lower-cased words of letters or digits, and Han runs as overlapping pairs.

    A Han run of one character is one token; a run of length L >= 2 gives its
    L - 1 two-character pieces in order. Everything else separates tokens.
    """
    runs = F.regexp_extract_all(clean, F.lit(_TOKEN_RUN), 1)

    def pieces(run: Column) -> Column:
        n = F.char_length(run)
        pairs = F.transform(F.sequence(F.lit(1), n - 1), lambda i: run.substr(i, F.lit(2)))
        return F.when(~run.rlike(r"^\p{IsHan}"), F.array(F.lower(run))) \
            .when(n == 1, F.array(run)).otherwise(pairs)

    return F.coalesce(F.flatten(F.transform(runs, pieces)), F.array().cast("array<string>"))


def keyword_grade(text: Column) -> Column:
    """Grade of the first keyword contained in the text, else the neutral grade."""
    chain = None
    for word, grade in KEYWORD_GRADES:
        cond = F.instr(text, word) > 0
        chain = F.when(cond, F.lit(grade)) if chain is None else chain.when(cond, F.lit(grade))
    return chain.otherwise(F.lit(DEFAULT_GRADE)).cast("int")


def fixed_length_tail(values: Column, length: int, fill=0) -> Column:
    """The last ``length`` items, preceded by ``fill`` items when there are fewer."""
    padded = F.concat(F.array_repeat(F.lit(fill), F.greatest(F.lit(length) - F.size(values), F.lit(0))), values)
    return F.slice(padded, -length, length)
