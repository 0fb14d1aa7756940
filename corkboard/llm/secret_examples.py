"""Synthetic labelled findings for bootstrapping the secret filter before reviewed data is available.

Every value is synthetic: random characters formatted as a credential or as a benign lookalike. Add reviewed rows
from ``find_secrets`` to the training set so that the filter learns corpus-specific false positives.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.secret_scan import COMMON_WORDS, ISSUER_PREFIXES

_HEX = list("0123456789abcdef")
_DIGITS = list(string.digits)
_LOWER = list(string.ascii_lowercase)
_UPPERCASE_AND_DIGITS = list(string.ascii_uppercase + string.digits)
_ALPHANUMERIC = list(string.ascii_letters + string.digits)
_PRIVATE_KEY_HEADERS = [
    f"-----BEGIN {key_type}PRIVATE KEY-----\n"
    for key_type in ("", "RSA ", "EC ", "OPENSSH ")
]

# Context that immediately precedes a value.
_ASSIGNMENTS = [
    f"{name}{operator}"
    for name in (
        "password",
        "db_password",
        "pwd",
        "secret",
        "client_secret",
        "token",
        "access_token",
        "api_key",
    )
    for operator in ("=", ' = "', ": ", '": "')
]
_CREDENTIAL_CONTEXTS = [
    "Authorization: Bearer ",
    "the password is ",
    "use this api key ",
    "with the token ",
    "secret ",
]
_BENIGN_CONTEXTS = [
    "commit ",
    "sha256: ",
    "md5 ",
    "checksum = ",
    "request id ",
    "etag: ",
    "revision ",
    "order number ",
]
_PROSE_CONTEXTS = [
    "",
    "and then the ",
    "as shown in ",
    "de la ",
    "mit dem ",
    "(",
    "see ",
]

# Endings of the previous sentence, added as noise that is independent of the label.
_LEADING_CONTEXTS = [
    "",
    "",
    "",
    "and so on. ",
    "its hash. ",
    "a number, ",
    "by id ",
    "for example ",
]

_PATHS = [
    "",
    "web",
    "news/2024/05",
    "src/app.py",
    "deploy/.env",
    "config/settings.yaml",
    "docs/setup.md",
    "tests/a.py",
]
_TRAILING_CONTEXTS = ["", '"', '" and so on', " in the next step", ".\nThe end", ",\n"]

# Value templates: the label, preceding contexts, value prefixes, the parts to sample after the prefix,
# and the minimum and maximum number of parts.
_TEMPLATES = (
    (True, _ASSIGNMENTS, [""], _HEX, 12, 64),
    (True, _ASSIGNMENTS, [""], _ALPHANUMERIC, 10, 48),
    (True, _ASSIGNMENTS, ["x", "Q", "7"], [*_ALPHANUMERIC, *"+/!#%&*$@"], 9, 44),
    (
        True,
        _ASSIGNMENTS,
        ["Summer", "hunter", "Tr0ub", "dragon"],
        [*_DIGITS, "!"],
        2,
        5,
    ),
    (True, ["postgres://admin:", "https://deploy:"], [""], _ALPHANUMERIC, 8, 32),
    (True, _CREDENTIAL_CONTEXTS, [""], _ALPHANUMERIC, 20, 64),
    (True, _CREDENTIAL_CONTEXTS, [""], _HEX, 24, 64),
    (True, _PROSE_CONTEXTS, ISSUER_PREFIXES, _UPPERCASE_AND_DIGITS, 16, 16),
    (
        True,
        [*_PROSE_CONTEXTS, *_ASSIGNMENTS[::8]],
        ISSUER_PREFIXES,
        _ALPHANUMERIC,
        20,
        200,
    ),
    (
        True,
        _PROSE_CONTEXTS,
        _PRIVATE_KEY_HEADERS,
        [*_ALPHANUMERIC, "+", "/", "\n"],
        20,
        400,
    ),
    (False, [*_PROSE_CONTEXTS, *_BENIGN_CONTEXTS], [""], _HEX, 16, 64),
    (False, [*_PROSE_CONTEXTS, *_BENIGN_CONTEXTS], [""], _DIGITS, 16, 22),
    (False, [*_PROSE_CONTEXTS, *_BENIGN_CONTEXTS], [""], [*_HEX, "-", "-"], 36, 36),
    (False, [*_BENIGN_CONTEXTS, "base64,"], [""], [*_ALPHANUMERIC, "+", "/"], 20, 200),
    (
        False,
        [*_PROSE_CONTEXTS, *_BENIGN_CONTEXTS],
        ["", "INV", "1Z"],
        _UPPERCASE_AND_DIGITS,
        16,
        24,
    ),
    (
        False,
        _PROSE_CONTEXTS,
        ["v2", "get"],
        [word.title() for word in COMMON_WORDS],
        3,
        7,
    ),
    (
        False,
        _PROSE_CONTEXTS,
        ["2024", "v1"],
        [sep + word for word in COMMON_WORDS for sep in "-_/"],
        3,
        8,
    ),
    (False, _PROSE_CONTEXTS, ["1", "a2"], _LOWER, 15, 28),
    (
        False,
        _ASSIGNMENTS,
        ["your", "my", "${env", "<the", "config.get("],
        [f"_{word}" for word in COMMON_WORDS],
        1,
        3,
    ),
    (False, _ASSIGNMENTS, [""], list(COMMON_WORDS), 2, 3),
    (False, _ASSIGNMENTS, ["", *ISSUER_PREFIXES], ["x" * 8, "*" * 8, "0" * 8], 2, 4),
    (
        False,
        [*_PROSE_CONTEXTS, *_ASSIGNMENTS[::8]],
        ISSUER_PREFIXES,
        ["EXAMPLE", "YOUR", "KEY", "HERE", "TEST", "7"],
        4,
        6,
    ),
)
_TEMPLATE_FIELDS = {
    "is_secret": "boolean",
    "before": "array<string>",
    "prefixes": "array<string>",
    "parts": "array<string>",
    "least": "int",
    "most": "int",
}


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate deterministic synthetic findings with ``path``, ``before``, ``value``, ``after`` and ``is_secret``."""

    def random_int(salt: str | Column, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(upper_bound)).cast("int")

    def random_choice(salt: str | Column, choices: Column) -> Column:
        return F.get(choices, random_int(salt, F.size(choices)))

    def maybe_uppercase(text: Column) -> Column:
        return F.when(random_int("case", 8) == 0, F.upper(text)).otherwise(text)

    templates_json = json.dumps(
        [dict(zip(_TEMPLATE_FIELDS, template, strict=True)) for template in _TEMPLATES]
    )
    template_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _TEMPLATE_FIELDS.items()
    )
    template = random_choice(
        "shape", F.from_json(F.lit(templates_json), f"array<struct<{template_schema}>>")
    )
    length = F.col("least") + random_int("length", F.col("most") - F.col("least") + 1)
    body = F.array_join(
        F.transform(
            F.sequence(F.lit(1), length), lambda i: random_choice(i, F.col("parts"))
        ),
        "",
    )
    before = F.concat(
        random_choice("earlier", F.lit(_LEADING_CONTEXTS)),
        random_choice("before", F.col("before")),
    )
    return (
        spark.range(num_rows, numPartitions=4)
        .select("id", F.inline(F.array(template)))
        .select(
            random_choice("path", F.lit(_PATHS)).alias("path"),
            maybe_uppercase(before).alias("before"),
            F.concat(
                random_choice("prefix", F.col("prefixes")), maybe_uppercase(body)
            ).alias("value"),
            random_choice("after", F.lit(_TRAILING_CONTEXTS)).alias("after"),
            "is_secret",
        )
    )
