"""Token counting and token-budget cuts.

A token is one CJK ideograph (U+4E00 to U+9FFF), a maximal run of other Unicode
letters and digits, or one other non-space character.  White space is never a
token.  The same rule is given as a Java pattern (for Spark expressions) and a
Python ``regex`` pattern (for code that runs inside pandas batches).
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

CJK_JAVA = r"\x{4E00}-\x{9FFF}"
TOKEN_JAVA = rf"[{CJK_JAVA}]|[\p{{L}}\p{{N}}&&[^{CJK_JAVA}]]++|[^\p{{IsWhite_Space}}]"
# A token together with the white space in front of it.
TOKEN_WITH_SPACE_JAVA = rf"\p{{IsWhite_Space}}*+(?:{TOKEN_JAVA})"

TOKEN_PY = regex.compile(r"[\u4e00-\u9fff]|(?:(?![\u4e00-\u9fff])[\p{L}\p{N}])++|[^\p{White_Space}]")
TOKEN_WITH_SPACE_PY = regex.compile(
    r"\p{White_Space}*+(?:[\u4e00-\u9fff]|(?:(?![\u4e00-\u9fff])[\p{L}\p{N}])++|[^\p{White_Space}])"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_count(text) -> Column:
    """Number of tokens in ``text`` (0 for empty text, NULL for NULL)."""
    return F.size(F.regexp_extract_all(_col(text), F.lit(TOKEN_JAVA), 0)).cast("int")


def spaced_tokens(text) -> Column:
    """Tokens with their leading white space; concatenated they rebuild the text
    up to the end of its last token."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_WITH_SPACE_JAVA), 0)


def head_tokens(text, n) -> Column:
    """Text up to the end of the ``n``-th token; the whole text when it has at most ``n``."""
    toks = spaced_tokens(text)
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.when(F.size(toks) <= n_col, _col(text)).otherwise(
        F.array_join(F.slice(toks, F.lit(1), F.greatest(n_col, F.lit(0))), "")
    )


def head_and_tail_tokens(text, n: int) -> Column:
    """Head and tail around ``...``: tokens 1..floor(n/2), then the last ceil(n/2)."""
    toks = spaced_tokens(text)
    size = F.size(toks)
    left, right = n // 2, n - n // 2
    head = F.array_join(F.slice(toks, F.lit(1), F.lit(left)), "") if left > 0 else F.lit("")
    tail = F.array_join(F.slice(toks, size - F.lit(right) + 1, F.lit(right)), "")
    return F.when(size <= n, _col(text)).otherwise(F.concat(head, F.lit("..."), tail))


def count_tokens_py(text: str | None) -> int:
    """Python form of :func:`token_count`, for code inside pandas batches."""
    if not text:
        return 0
    return len(TOKEN_PY.findall(text))


def spaced_tokens_py(text: str) -> list[str]:
    return TOKEN_WITH_SPACE_PY.findall(text or "")
