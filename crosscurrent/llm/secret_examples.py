"""Synthetic labelled findings to bootstrap training until reviewed findings are available.

Values are generated deterministically from the row ID, so none is a working credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    elt,
    format_string,
    initcap,
    lit,
    pmod,
    repeat,
    rpad,
    sequence,
    transform,
    upper,
    when,
)

from crosscurrent.llm.secret_features import DICTIONARY, HARMLESS_WORDS

_HEX = string.digits + "abcdef"
_BASE62 = string.digits + string.ascii_letters
_SYLLABLES = [
    onset + rhyme
    for onset in ("", "b", "ch", "d", "k", "l", "m", "n", "r", "sch", "st", "th", "w")
    for rhyme in ("", "a", "e", "eau", "ing", "ion", "ont", "u")
]
_SECRET_NAMES = (
    """token api_key apiKey access_token client_secret secret password db_password
    SECRET_KEY TOKEN PASSWORD auth""".split()
)
_OTHER_NAMES = ["name", "class", "href", "title", "mode"]
_ASSIGNMENTS = [' = "', "='", '": "', "=", ": ", " = ", " is ", " "]
_PLACEHOLDERS = (
    """your_api_key_here <insert-token-here> ${ACCESS_TOKEN} changeme password123
    xxxxxxxxxxxxxxxxxxxx ******** [REDACTED] os.environ.get( 0000000000000000 {{secret_name}}
    sk-xxxxxxxxxxxxxxxxxxxxxxxx YOUR_CLIENT_SECRET""".split()
)
_ANY_PATHS = ["", "", "web", "forum", "src/main.py", "app/client.js", "notes.txt"]
_SETTINGS_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "tests/settings.py",
]
_SAMPLE_PATHS = [
    "tests/fixtures.json",
    "docs/setup.md",
    "package-lock.json",
    "config/app.yml",
]


def _pick_literal(salt: str, choices: Sequence, *salt_cols: Column) -> Column:
    return lit(list(choices))[pmod(F.hash("id", lit(salt), *salt_cols), len(choices))]


def _join_random_parts(
    salt: str, parts: Sequence[str], counts: Sequence[int], sep: str = ""
) -> Column:
    positions = sequence(lit(1), _pick_literal(f"{salt} count", counts))
    return array_join(
        transform(positions, lambda pos: _pick_literal(salt, parts, pos)), sep
    )


def _pick_column(salt: str, *choices: Column) -> Column:
    return elt(pmod(F.hash("id", lit(salt)), len(choices)) + 1, *choices)


def _example_values() -> dict[str, Column]:
    """Map each candidate value type to an expression that generates examples of it."""
    digest = _join_random_parts("hex", _HEX, [24, 32, 40, 40, 64])
    base62_value = _join_random_parts("letters", _BASE62, [20, 24, 32, 36, 48])
    base64_value = _join_random_parts("base64", _BASE62 + "+/", [22, 40, 43, 64, 86])
    word = rpad(
        _join_random_parts("word", _SYLLABLES, [7, 9]),
        _pick_literal("size", [16, 17, 18, 20, 24, 34]),
        "en",
    )
    prefix = _pick_literal(
        "issuer", ["ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "npm_", "eyJ"]
    )
    return {
        "random": _pick_column(
            "random", digest, digest, upper(digest), base62_value, base64_value
        ),
        "issued": _pick_column(
            "issued",
            concat(prefix, base62_value),
            concat(prefix, repeat(base62_value, 3)),
            concat(
                lit("AKIA"),
                _join_random_parts("access", string.ascii_uppercase + "234567", [16]),
            ),
            format_string(
                "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
                base64_value,
            ),
        ),
        "password": _join_random_parts(
            "password", _BASE62 + "0123456789!#$%*", [8, 10, 12, 16]
        ),
        "word": _pick_column("case", word, word, upper(word), initcap(word)),
        "number": _join_random_parts("number", string.digits, [16, 16, 19, 24]),
        "name": _pick_column(
            "name",
            _pick_literal("placeholder", _PLACEHOLDERS),
            upper(_join_random_parts("constant", DICTIONARY, [2, 3, 4], "_")),
            *(
                _join_random_parts("identifier", DICTIONARY, [2, 3, 4, 6], sep)
                for sep in ("_", "-", "/", "")
            ),
        ),
    }


def generate_synthetic_findings(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` labelled findings with the schema that ``train_forest`` expects."""
    prose = _join_random_parts(
        "prose", [*_SYLLABLES, *DICTIONARY[::4]], [0, 3, 8, 8], " "
    )
    assignment = _pick_literal("assignment", _ASSIGNMENTS)
    context_prefixes = {
        "prose": lit(""),
        "secret": concat(_pick_literal("secret", _SECRET_NAMES), assignment),
        "harmless": concat(_pick_literal("harmless", HARMLESS_WORDS), assignment),
        "setting": concat(_pick_literal("setting", _OTHER_NAMES), assignment),
        "login": lit("postgres://admin:"),
    }
    # Each case is (value type, context, is_secret).
    cases = [
        *(("random", "secret", True),) * 4,
        ("password", "secret", True),
        ("password", "login", True),
        ("issued", "secret", True),
        ("issued", "prose", True),
        ("issued", "setting", True),
        *(("random", context, False) for context in ("harmless", "prose", "setting")),
        *(
            ("name", context, False)
            for context in ("secret", "secret", "prose", "setting", "login")
        ),
        *(("word", context, False) for context in ("prose", "prose", "secret")),
        *(("number", context, False) for context in ("prose", "harmless")),
        ("password", "setting", False),
    ]
    value_type, context, is_secret = (
        _pick_literal("case number", column) for column in zip(*cases)
    )

    def select_by_name(choices: dict[str, Column], name: Column) -> Column:
        return coalesce(*(when(name == key, choice) for key, choice in choices.items()))

    paths = [
        _pick_literal("path", [*_ANY_PATHS, *extra_paths])
        for extra_paths in (_SETTINGS_PATHS, _SAMPLE_PATHS)
    ]
    return spark.range(count).select(
        select_by_name(_example_values(), value_type).alias("value"),
        concat_ws(" ", prose, select_by_name(context_prefixes, context)).alias(
            "before"
        ),
        concat(when(context == "login", "@").otherwise(" "), prose).alias("after"),
        when(is_secret, paths[0]).otherwise(paths[1]).alias("path"),
        is_secret.alias("is_secret"),
    )
