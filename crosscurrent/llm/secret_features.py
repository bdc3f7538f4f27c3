"""Regex patterns for candidate credentials, and features for filtering out false positives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    left,
    lit,
    regexp_count,
    regexp_replace,
    right,
)

CONTEXT_CHARS = 48

# Words that are common in identifiers and placeholders but rare in random strings.
DICTIONARY = """access account admin api app application auth base bucket build cache change client
    cloud config content context create data database default demo dev dummy enter env environment
    error example fake field file foo get handler header here host http index input insert item key
    length list local login manager message method model name none null object option output page
    pass password path placeholder private project provider public read redacted replace request
    response sample secret server service session set setting source string test text the this todo
    token type update url user value variable version write your""".split()
SECRET_WORDS = (
    "apikey auth bearer credential key passwd password pwd secret token".split()
)
HARMLESS_WORDS = (
    """checksum commit digest dummy etag example fake fingerprint hash id integrity md5
    placeholder revision sample sha sha1 sha256 sha512 uuid version""".split()
)

# Key prefixes of widely used services.
ISSUER_PREFIXES = """AKIA ASIA AIza ghp_ gho_ glpat- npm_ sk- sk_live_ xoxb- xoxp- eyJ
    -----BEGIN""".split()


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(sorted(words, key=len, reverse=True))})"


_SECRET_NAME = rf"(?i:{_regex_alternation(SECRET_WORDS)}s?)"
_PADDING = rf"[ \t]{{0,{CONTEXT_CHARS}}}"
# The name lookbehind is slow, so a cheap check of the preceding characters runs first.
_AFTER_SECRET_NAME = (
    rf"""(?<=[=:>]|[=:> \t][ \t])(?<={_SECRET_NAME}["']?{_PADDING}(?::=|=>|[=:]){_PADDING})"""
    rf"|(?<=[ \t])(?<={_SECRET_NAME}(?: is:?)?[ \t])"
)
# A match must not consume a URL or the next setting, or any secrets in those would be missed.
_URL_OR_SETTING = rf"[\w+.:-]*?(?:://|{_SECRET_NAME}:)"
_END_OF_VALUE = r"""[&;,]\w++=|[.,;:)\]}`]{1,4}+(?![^\s"'<>])"""

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
_TOKENS = {
    "web token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    "quoted value": r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])""",
    "bare value": r"""(?<=\w=)[^\s"'&;,<>=]{8,}+={0,2}""",
    "password in a url": r"(?<=\w:)[^\s:@/]{6,}+(?=@)",
    "named value": (
        rf"(?=[^\s(\[{{`]\S{{7}})(?:{_AFTER_SECRET_NAME})(?!{_URL_OR_SETTING})"
        rf"""(?:(?!{_END_OF_VALUE})[^\s"'<>=]){{8,}}+={{0,2}}"""
    ),
    "long run": r"[\w+/-]{16,}+={0,2}",
}
CANDIDATE_PATTERN = rf"{_PRIVATE_KEY}|(?<![\w+/-])(?:{'|'.join(_TOKENS.values())})"


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build feature columns for a candidate ``value`` and its context, treating nulls as empty."""
    value, path = coalesce(value, lit("")), coalesce(path, lit(""))
    before = right(coalesce(before, lit("")), lit(CONTEXT_CHARS))
    after = left(coalesce(after, lit("")), lit(CONTEXT_CHARS))
    length = greatest(F.length(value), lit(1))

    def transition_rate(run_pattern: str) -> Column:
        return (regexp_count(value, lit(run_pattern)) - 1) / length

    def coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    secret_pattern = rf"(?i){_regex_alternation(SECRET_WORDS)}s?(?![a-z])"
    harmless_pattern = rf"(?i)(?<![a-z]){_regex_alternation(HARMLESS_WORDS)}(?![a-z])"
    feature_cols = {
        "length": length,
        "class_transitions": transition_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "vowel_transitions": transition_rate("(?i)[aeiouy]+|[^aeiouy]+"),
        "repeated_characters": coverage(r"(.)(?=\1)"),
        "digit_share": coverage("[0-9]+"),
        "symbol_share": coverage("[^A-Za-z0-9]+"),
        "dictionary_coverage": coverage(f"(?i){_regex_alternation(DICTIONARY)}"),
        "issuer_prefix": value.rlike(f"^{_regex_alternation(ISSUER_PREFIXES)}"),
        "path_of_settings": path.rlike(
            r"(?i)\.env|config|credential|secret|settings|deploy"
        ),
        "path_of_samples": path.rlike(
            r"(?i)test|fixture|example|sample|docs?/|readme|lock|\.sum"
        ),
        "named_as_secret": before.rlike(rf"{secret_pattern}(?: is)?\W{{0,6}}$"),
        "secret_word_before": before.rlike(secret_pattern),
        "named_as_harmless": before.rlike(rf"{harmless_pattern}\W{{0,6}}$"),
        "harmless_word_nearby": concat_ws(" ", before, after).rlike(harmless_pattern),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "in_url_login": before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
    }
    return {name: feature.cast("double") for name, feature in feature_cols.items()}
