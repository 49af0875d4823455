"""Regex patterns for candidate secrets and feature extraction for the secret classifier."""

import re
from collections.abc import Collection, Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm.frequencies import select_most_frequent
from innflow.workspace import materialize_as_parquet

# Keywords that indicate a credential, a harmless identifier, or a placeholder value.
CREDENTIAL_WORDS = (
    "api_key access_key secret token password passwd pwd credentials auth bearer key"
)
IDENTIFIER_WORDS = (
    "commit revision sha1 sha256 md5 hash checksum digest etag id uuid version path"
)
PLACEHOLDER_WORDS = (
    "example sample dummy fake test placeholder changeme your insert here redacted"
)

# Published prefixes of cloud, code-hosting, chat and payment keys, and of JSON web tokens.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ sk- hf_ eyJ"
)

# The quotes, whitespace and assignment operator that precede the value in a candidate match.
VALUE_PREFIX_PATTERN = r"""^["'`]?+[ \t]*+(?:[:=]>?[ \t]*+)?+["'`]?+"""

_ASSIGNMENT = r"[:=]>?[ \t]*+"
_QUOTE_CHARS = "\"'`"
_PEM_BOUNDARY = r"-----{} [A-Z ]{{0,30}}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = (
    _PEM_BOUNDARY.format("BEGIN")
    + rf"(?:(?:(?!-----)[\s\S])*+{_PEM_BOUNDARY.format('END')}|(?:\s++[\w+/=]{{16,}}+)*+)"
)
_QUOTED_VALUE = r"""(?<=["'`])(?!\w++://)[^\s"'`]{6,}+"""
_UNQUOTED_VALUE = (
    r"""(?!\w*+:?//)(?:(?!@[\w-]{1,63}+[.:/]\w|&\w{1,63}+=)[^\s"'`,;]){6,}+"""
)
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w+/-]{8,}+)*+(?:={1,2}+(?![\w\"']))?"
_VALUE = f"[{_QUOTE_CHARS}]?+(?!-----)(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"

CONTEXT_CHARS = 48
DICTIONARY_SIZE = 4096


def build_trie_pattern(words: Iterable[str]) -> str:
    """Build a longest-match regex for ``words``, structured as a trie for fast matching."""
    words = sorted(set(words))
    branches = [
        re.escape(first_char) + build_trie_pattern(word[1:] for word in group)
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    if len(branches) > 1 or (branches and "" in words):
        return f"(?:{'|'.join(branches)}){'?' * ('' in words)}"
    return "".join(branches)


def _quoted_phrase_pattern(exclude: str) -> str:
    """Build a regex for a single-line quoted phrase that contains no match of ``exclude``.

    The match includes the opening quote but not the closing one.
    """
    alternatives = (
        rf"{quote}(?!\w++://)(?:(?!{exclude})(?:\\.|[^{quote}\r\n])){{6,}}+(?={quote})"
        for quote in _QUOTE_CHARS
    )
    return f"(?:{'|'.join(alternatives)})"


def _build_candidate_pattern() -> str:
    """Build the regex that matches candidate secrets.

    Candidates are private keys, assigned values, long tokens, quoted phrases and words after a
    credential keyword. The last two are skipped if they contain another candidate, which would
    otherwise be obscured by the harmless text around it.
    """
    primary = f"{_PRIVATE_KEY}|{_ASSIGNMENT}{_VALUE}|{_LONG_TOKEN}"
    keyword = (
        f"(?:(?<![a-z])|(?=[A-Z]))(?i:{build_trie_pattern(CREDENTIAL_WORDS.split())})"
    )
    after_keyword = rf"(?=[ \t:={_QUOTE_CHARS}])(?<={keyword})"
    word = rf"[ \t]++(?![:=]|\S*?(?:{primary})){_VALUE}"
    passphrase = rf"[{_QUOTE_CHARS}]?+[ \t]*+(?:{_ASSIGNMENT})?+{_quoted_phrase_pattern(primary)}"
    phrase = _ASSIGNMENT + _quoted_phrase_pattern(
        f"{primary}|{after_keyword}(?:{passphrase}|{word})"
    )
    return f"{after_keyword}(?:{passphrase}|{word})|{phrase}|{primary}"


CANDIDATE_PATTERN = _build_candidate_pattern()


def build_dictionary(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return up to ``size`` words of 4 to 16 lowercase letters, selected by document frequency."""
    words = F.regexp_extract_all("text", F.lit(r"(?<!\S)[a-z]{4,16}+(?!\S)"), 0)
    counts = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    repeated_words = materialize_as_parquet(
        counts.filter(F.col("count") > 1), "dictionary"
    )
    return sorted(
        row.word
        for row in select_most_frequent(repeated_words, "count", size).collect()
    )


def candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Collection[str],
) -> Column:
    """Build a numeric feature array from a candidate's value, surrounding text and file path."""
    length = F.greatest(F.length(value), F.lit(1))
    before = F.regexp_replace(before, r"[ \t]{2,}+", " ")
    before = F.right(before, F.lit(CONTEXT_CHARS))
    after = F.left(after, F.lit(CONTEXT_CHARS))
    credential, identifier, placeholder = (
        build_trie_pattern(words.split())
        for words in (CREDENTIAL_WORDS, IDENTIFIER_WORDS, PLACEHOLDER_WORDS)
    )
    known_word = build_trie_pattern(
        [*dictionary, *f"{CREDENTIAL_WORDS} {PLACEHOLDER_WORDS}".split()]
    )

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = [
        length,
        # Character transitions: class changes, letter/digit changes and repeated characters.
        matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        matches_per_char("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        matches_per_char(r"(.)(?=\1)"),
        matches_per_char("[0-9]"),
        matches_per_char("[^a-zA-Z0-9]"),
        value.rlike(f"^(?:{build_trie_pattern(KEY_PREFIXES.split())}|-----BEGIN)"),
        value.rlike(rf"(?i){placeholder}|^[$<{{\[%]"),
        1 - F.length(F.regexp_replace(F.lower(value), known_word, "")) / length,
        path.rlike(r"(?i)test|example|sample|fixture|\bdocs?\b|readme"),
        path.rlike(r"(?i)\.env|config|settings|secret|credential|deploy"),
        before.rlike(rf"(?i){credential}\W*\z|://[^\s/]+:\z"),
        before.rlike(rf"(?i)(?<![a-z]){identifier}\W*\z"),
        F.concat_ws(" ", before, after).rlike(rf"(?i)(?<![\w.]){placeholder}(?![\w.])"),
        F.regexp_count(value, F.lit(r"[ \t]++")),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
