"""Credential detection and redaction: broad regexes find candidates and a random forest filters false positives.

The fitted forest is compiled to a single SQL expression, so scanning runs row by row in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.llm.columns import unique_column_name, version, sanitize_text

REDACTED = "[SECRET]"

# Credential prefixes of widely used services, plus the JWT prefix.
ISSUER_PREFIXES = "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp- eyJ".split()

# Words common in identifiers and placeholders. Random strings rarely contain them.
COMMON_WORDS = """
    access account admin api app application base build cache change client code config content create data
    default delete demo dummy element enter env error event example factory fake file form from goes handler here
    home image index input insert item key list load local login manager message model name none null number
    object option order output page pass password path placeholder private product public read redacted replace
    request required response result sample secret server service session string system table temp test text the
    this time token type update user value version view with word write your
""".split()

# Context keywords that indicate a credential, a benign random-looking value, or a placeholder.
_CREDENTIAL_WORDS = "passw(?:or)?d|pwd|secret|token|key|auth|bearer|credentials?"
_BENIGN_WORDS = (
    r"commit|sha-?\d*|md5|checksum|hash|digest|etag|uuid|id|revision|number|base64"
)
_PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder"

_ISSUER_PATTERN = "(?:" + "|".join(ISSUER_PREFIXES) + ")"
_TOKEN_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
_OPERATOR_PATTERN = r"""["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+["']?"""
_ASSIGNMENT_PATTERN = f"(?i:{_CREDENTIAL_WORDS}){_OPERATOR_PATTERN}"
_URL_USER_PATTERN = r"://[^\s:/@]{1,64}:"
_CREDENTIAL_PREFIX_PATTERN = f"(?:{_ASSIGNMENT_PATTERN}|{_URL_USER_PATTERN})"

# A candidate is a private key, a value after a credential assignment or URL username, or a long token
# with a digit, mixed case or an issuer prefix.
_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"
_CANDIDATE_PATTERN = "|".join(
    [
        rf"-----BEGIN {_KEY_LABEL_PATTERN}(?:(?s:.{{0,16384}}?)-----END {_KEY_LABEL_PATTERN}|[A-Za-z0-9+/=\r\n]*+)",
        rf"""{_ASSIGNMENT_PATTERN}[^\s"',;]{{6,}}+""",
        rf"{_URL_USER_PATTERN}[^\s@/]{{4,128}}+(?=@)",
        rf"(?<!{_TOKEN_CHARACTER_PATTERN})(?={_TOKEN_CHARACTER_PATTERN}{{16}})(?={_ISSUER_PATTERN}|{_TOKEN_CHARACTER_PATTERN}*?(?:\d|[a-z][A-Z]))"
        rf"{_TOKEN_CHARACTER_PATTERN}++(?!(?<=(?i:{_CREDENTIAL_WORDS})){_OPERATOR_PATTERN})={{0,2}}",
    ]
)

_CONTEXT_CHARACTERS = 32


def _extract_features(
    path: Column, before: Column, value: Column, after: Column
) -> Column:
    """Return the feature vector of a finding as an array of doubles."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_word(text: Column, words: str) -> Column:
        return text.rlike(f"(?i)(?<![a-z])(?:{words})(?![a-z])")

    common_words_pattern = "(?i)" + "|".join(
        sorted(COMMON_WORDS, key=len, reverse=True)
    )
    features = [
        length,
        # Character classes and the transitions between them.
        match_ratio(r"\d"),
        match_ratio("[A-Z]"),
        match_ratio("[0-9a-fA-F]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio(r"[a-z]+|[A-Z]+|\d+|[^A-Za-z0-9]+"),
        match_ratio(r"(.)(?=\1{4})"),
        1 - F.length(F.regexp_replace(value, common_words_pattern, "")) / length,
        value.rlike(f"^(?:{_ISSUER_PATTERN}|-----BEGIN)"),
        value.rlike(r"^[$<{\[]|\("),
        # Surrounding context.
        before.rlike(_CREDENTIAL_PREFIX_PATTERN + r"\z"),
        contains_word(before, _CREDENTIAL_WORDS),
        contains_word(before, _BENIGN_WORDS),
        contains_word(F.concat_ws(" ", before, after), _PLACEHOLDER_WORDS),
        # File type.
        contains_word(path, "tests?|docs?|examples?|fixtures?|md|lock"),
        contains_word(
            path, "env|conf|config|settings|credentials|ya?ml|ini|properties"
        ),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile a tree's ``toDebugString`` lines to a SQL expression over the feature array ``f`` that returns 0 or 1."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _tree_to_sql(lines)
        _ = next(lines)
        right = _tree_to_sql(lines)
        return f"if(f[{split[1]}] <= {split[2]}D, {left}, {right})"
    return str(int(float(line.removeprefix("Predict:"))))


@dataclass(frozen=True)
class SecretFilter:
    """A random forest compiled to SQL over the feature array ``f``.

    ``votes`` evaluates to the fraction of trees that classify a finding as a secret.
    """

    votes: str

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        num_trees: int = 25,
        max_depth: int = 10,
        sample_rows: int = 100_000,
    ) -> SecretFilter:
        """Train on at most ``sample_rows`` rows of ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

        Null strings are treated as empty and unlabelled rows are skipped. If no row has a label, the filter
        classifies every candidate as a secret.
        """
        text_cols = [
            sanitize_text(name) for name in ("path", "before", "value", "after")
        ]
        labelled = findings.filter(F.isnotnull("is_secret"))
        if not (count := labelled.count()):
            return cls("1D")
        if count > sample_rows:
            labelled = labelled.orderBy(F.xxhash64(*text_cols)).limit(sample_rows)
        label = F.col("is_secret").cast("double")
        features = array_to_vector(_extract_features(*text_cols))
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        forest = classifier.fit(
            labelled.select(label.alias("label"), features.alias("features"))
        )
        tree_lines = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees
        )
        return cls(f"({' + '.join(map(_tree_to_sql, tree_lines))}) / {num_trees}")

    def _with_scan(
        self, documents: DataFrame, path: str | None, scan_col: str
    ) -> DataFrame:
        """Add the struct ``scan_col`` with the candidates (``found``), their ``scores`` and surrounding text (``gaps``).

        Each step overwrites the column and references it more than once, which stops Spark from inlining and
        re-evaluating the previous step.
        """
        state, text = F.col(scan_col), sanitize_text()
        source_path = sanitize_text(path) if path else F.lit("")

        def build_finding(match: Column, index: Column) -> Column:
            prefix = F.regexp_extract(match, f"^{_CREDENTIAL_PREFIX_PATTERN}", 0)
            return F.struct(
                prefix.alias("lead"),
                F.concat(
                    F.substring(state["gaps"][index], -_CONTEXT_CHARACTERS, 2**30),
                    prefix,
                ).alias("before"),
                F.substr(match, F.length(prefix) + 1).alias("value"),
                F.substring(state["gaps"][index + 1], 1, _CONTEXT_CHARACTERS).alias(
                    "after"
                ),
            )

        def featurize(finding: Column) -> Column:
            return _extract_features(
                source_path, finding["before"], finding["value"], finding["after"]
            )

        gaps = F.when(F.size(state) > 0, F.split(text, _CANDIDATE_PATTERN))
        findings = F.transform(state["matches"], build_finding)
        steps = [
            F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0),
            F.struct(state.alias("matches"), gaps.alias("gaps")),
            F.struct(state["gaps"].alias("gaps"), findings.alias("found")),
            state.withField("features", F.transform(state["found"], featurize)),
            state.withField(
                "scores", F.expr(f"transform({scan_col}.features, f -> {self.votes})")
            ),
        ]
        for step in steps:
            documents = documents.withColumn(scan_col, step)
        return documents

    def find_secrets(
        self, documents: DataFrame, path: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per candidate, with its ``score`` and ``is_secret`` (``score >= threshold``).

        Rows also have ``doc_id``, the zero-based ``start`` and ``length`` in code points, and the columns that
        ``fit`` takes. ``path`` optionally names the column holding a document's file path, URL or source. Texts
        without candidates, including null and empty ones, produce no rows. Input rows with the same id, path and
        text are deduplicated.
        """
        source_path = (sanitize_text(path) if path else F.lit("")).alias("path")
        scanned = self._with_scan(
            documents.select("doc_id", version().alias("version"), source_path, "text"),
            "path",
            "scan",
        )
        gap_lengths = F.transform(
            F.slice("scan.gaps", 1, F.size("scan.found")), F.length
        )
        zipped = F.arrays_zip(
            gap_lengths.alias("gap"),
            F.col("scan.found").alias("found"),
            F.col("scan.scores").alias("score"),
        )
        rows = scanned.select(
            "doc_id", "version", "path", F.posexplode(zipped).alias("number", "each")
        )
        rows = rows.select(
            "doc_id",
            "version",
            "path",
            "number",
            "each.gap",
            "each.score",
            "each.found.*",
        ).distinct()
        segment_length = F.col("gap") + F.length("lead") + F.length("value")
        end = F.sum(segment_length).over(
            Window.partitionBy("doc_id", "version", "path").orderBy("number")
        )
        return rows.select(
            "doc_id",
            (end - F.length("value")).alias("start"),
            F.length("value").alias("length"),
            "path",
            "before",
            "value",
            "after",
            "score",
            (F.col("score") >= threshold).alias("is_secret"),
        )

    def redact(
        self, documents: DataFrame, path: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``REDACTED``, leaving everything else unchanged.

        Requires no shuffle, so it also works on streaming DataFrames.
        """
        scan_col = unique_column_name(documents, "scan")
        state = F.col(scan_col)

        def redact_segment(finding: Column, index: Column) -> Column:
            value = F.when(state["scores"][index] >= threshold, REDACTED).otherwise(
                finding["value"]
            )
            return F.concat(state["gaps"][index], finding["lead"], value)

        redacted = F.concat(
            F.array_join(F.transform(state["found"], redact_segment), ""),
            F.element_at(state["gaps"], -1),
        )
        text = F.when(F.array_max(state["scores"]) >= threshold, redacted).otherwise(
            F.col("text")
        )
        return (
            self._with_scan(documents, path, scan_col)
            .withColumn("text", text)
            .drop(scan_col)
        )
