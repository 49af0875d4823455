"""Synthetic labelled findings to bootstrap the classifier until reviewed findings exist.

All values are generated from hashes of row numbers. They mimic the formats of real credentials and
of the harmless strings that cause false positives in a regex search.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.functions.columns import record, explode_structs
from innflow.llm.secret_features import (
    CREDENTIAL_WORDS,
    IDENTIFIER_WORDS,
    KEY_PREFIXES,
    PLACEHOLDER_WORDS,
)

_COMMON_WORDS = (
    "account between channel default message number request service window".split()
)
_SAMPLE_PATHS = ["tests/test_login.py", "docs/setup.md", "examples/client.js"]
_NON_SAMPLE_PATHS = ["", "web", "forum", "src/main.c", ".env", "config/settings.yml"]


class _RandomExpressions:
    """Builds independent pseudo-random expressions that depend only on the ``id`` column."""

    def __init__(self) -> None:
        self._salts = count()

    def number(self, min_value: int, max_value: int) -> Column:
        salted_hash = F.xxhash64("id", F.lit(next(self._salts)))
        return (F.pmod(salted_hash, F.lit(max_value - min_value + 1)) + min_value).cast(
            "int"
        )

    def choice(self, options: Sequence[str]) -> Column:
        return F.get(
            F.split(F.lit("\t".join(options)), "\t"), self.number(0, len(options) - 1)
        )

    def either(self, *options: Column) -> Column:
        return F.elt(self.number(1, len(options)), *options)

    def hex(self, length: Column | int) -> Column:
        return F.left(
            F.sha2(F.concat_ws(":", "id", F.lit(next(self._salts))), 512), F.lit(length)
        )

    def base64(self, length: Column | int) -> Column:
        return F.left(F.base64(F.unhex(self.hex(96))), F.lit(length))

    def alphanumeric(self, length: Column | int) -> Column:
        return F.translate(self.base64(length), "+/", "x7")


def generate_seed_findings(
    spark: SparkSession, dictionary: Sequence[str], rows_per_template: int = 300
) -> DataFrame:
    """Generate ``(value, before, after, path, is_secret)`` rows with ``dictionary`` as context."""
    rng = _RandomExpressions()
    vocabulary = [*_COMMON_WORDS, *dictionary[:: len(dictionary) // 200 + 1]]
    words = [F.col(f"word_{i}") for i in range(5)]

    def build_assignment(keyword: Column) -> Column:
        name = rng.either(
            keyword, F.upper(keyword), F.concat_ws("_", words[4], keyword)
        )
        return F.concat(name, rng.choice([' = "', "=", ": ", '": "', "='", " "]))

    base_df = spark.range(rows_per_template, numPartitions=1).withColumns(
        {f"word_{i}": rng.choice(vocabulary) for i in range(len(words))}
    )
    base_df = base_df.withColumns(
        {
            "credential": build_assignment(rng.choice(CREDENTIAL_WORDS.split())),
            "identifier": build_assignment(rng.choice(IDENTIFIER_WORDS.split())),
            "prose": F.concat(words[4], rng.choice([" ", ". ", ": ", "\n"])),
            "digest": rng.hex(rng.number(4, 8) * 8),
            "uuid": F.concat_ws("-", *(rng.hex(digits) for digits in (8, 4, 4, 4, 12))),
            "key": rng.alphanumeric(rng.number(16, 48)),
            "stand_in": rng.choice(PLACEHOLDER_WORDS.split()),
            "weak": F.concat(
                F.initcap(words[0]), rng.number(1, 9999), rng.choice(["", *"!#"])
            ),
            "any_path": rng.choice(_SAMPLE_PATHS + _NON_SAMPLE_PATHS),
            "after": F.concat(rng.choice(['" ', " ", "\n"]), words[2]),
        }
    )
    credential = base_df["credential"]
    identifier = base_df["identifier"]
    prose = base_df["prose"]
    digest = base_df["digest"]
    uuid = base_df["uuid"]
    key = base_df["key"]
    placeholder = base_df["stand_in"]
    any_context = rng.either(credential, identifier, prose)
    neutral_context = rng.either(identifier, prose)
    prefix = rng.choice(KEY_PREFIXES.split())
    cloud_key = F.concat(rng.choice(["AKIA", "ASIA"]), F.upper(rng.alphanumeric(16)))
    url_context = F.format_string("https://%s:", words[1])
    pem_format = "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
    masked = F.repeat(rng.choice("xX*0."), rng.number(8, 36))
    variable = rng.choice(
        ["${API_KEY}", "$TOKEN", "<password>", "{{secret}}", "[REDACTED]"]
    )
    compound = F.replace(
        F.concat_ws(" ", *words[:4]), F.lit(" "), rng.choice(["", *"_-/."])
    )
    phrase = F.array_join(F.slice(F.array(*words), 1, rng.number(2, 5)), " ")
    unknown_word = F.regexp_replace(F.lower(key), "[0-9]", "e")
    unknown_words = F.regexp_replace(
        F.left(unknown_word, F.length(phrase)), "(.{5}).(?=.)", "$1 "
    )
    phrase = rng.either(phrase, F.initcap(phrase), unknown_words)

    def build_template(
        is_secret: bool,
        value: Column,
        before: Column,
        path: Column = base_df["any_path"],
    ) -> Column:
        context = {
            "before": F.concat_ws(" ", words[3], before),
            "after": base_df["after"],
        }
        return record(value=value, **context, path=path, is_secret=is_secret)

    templates = [
        build_template(True, digest, credential),
        build_template(True, rng.either(F.upper(digest), uuid), credential),
        build_template(
            True, rng.either(key, rng.base64(rng.number(10, 64))), credential
        ),
        build_template(
            True, F.concat(prefix, rng.either(key, F.upper(key))), any_context
        ),
        build_template(True, cloud_key, any_context),
        build_template(
            True,
            F.format_string(pem_format, F.repeat(key, rng.number(2, 40))),
            any_context,
        ),
        build_template(True, rng.either(key, base_df["weak"]), url_context),
        build_template(
            True, base_df["weak"], credential, rng.choice(_NON_SAMPLE_PATHS)
        ),
        build_template(False, base_df["weak"], credential, rng.choice(_SAMPLE_PATHS)),
        build_template(
            False, rng.either(digest, F.upper(digest), uuid), neutral_context
        ),
        build_template(
            False, rng.either(key, rng.base64(rng.number(20, 64))), neutral_context
        ),
        build_template(
            False, rng.either(masked, F.concat(prefix, masked), variable), any_context
        ),
        build_template(
            False,
            F.concat_ws("_", placeholder, rng.choice(CREDENTIAL_WORDS.split())),
            credential,
        ),
        build_template(
            False, F.concat(prefix, F.upper(F.concat(key, placeholder))), any_context
        ),
        build_template(False, rng.either(compound, F.upper(compound)), any_context),
        build_template(
            False, F.concat(words[0], *map(F.initcap, words[1:3])), any_context
        ),
        build_template(
            False, rng.either(words[0], F.initcap(words[0]), placeholder), any_context
        ),
        build_template(
            False,
            rng.either(unknown_word, F.upper(unknown_word), base_df["weak"]),
            neutral_context,
        ),
        build_template(
            False,
            F.concat(rng.number(10**5, 10**9), rng.choice(["", ".0", "-01"])),
            neutral_context,
        ),
        build_template(True, phrase, credential, rng.choice(_NON_SAMPLE_PATHS)),
        build_template(False, phrase, neutral_context),
        build_template(False, F.concat_ws(" ", placeholder, phrase), credential),
        build_template(False, F.concat(words[0], rng.choice(".:!?)")), any_context),
    ]
    return base_df.select(explode_structs(templates))
