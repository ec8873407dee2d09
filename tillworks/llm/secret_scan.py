"""Detect and redact credentials using only built-in Spark functions.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters out
false positives. The forest is compiled into a single SQL expression, so each text is scored within
its row: scanning needs no Python worker, and redaction needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.expressions import doc_id, let, text_or_empty, with_row_struct
from tillworks.llm.secret_examples import (
    API_KEY_FORMATS,
    PLACEHOLDER_WORDS,
    generate_synthetic_findings,
)
from tillworks.storage import materialize

REDACTION_MARKER = "[SECRET]"

_VALUE_CHAR = r"[\w!#$%&*+./?@^~-]"
_AFTER_ASSIGNMENT = r"(?<=[=:])>?+\h*+"
_QUOTED_VALUE = "|".join(
    rf"{quote}(?:[^{quote}\\\r\n]|\\.){{6,}}+(?={quote})" for quote in "\"'"
)
# Brackets, commas and semicolons are part of an unquoted value unless they end it or precede the next assignment.
_BRACKETED = rf"\({_VALUE_CHAR}*+\)|\[{_VALUE_CHAR}*+\]|\{{{_VALUE_CHAR}*+\}}"
_INNER_PUNCTUATION = rf"[()\[\]{{}},;]++(?={_VALUE_CHAR})(?![\w.-]++\h*+[=:])"
_BARE_VALUE = rf"""["']?(?!//)(?:{_VALUE_CHAR}++|{_BRACKETED}|{_INNER_PUNCTUATION})++(?<=[^=:>\h"']{{6}})=*+"""
_LONG_TOKEN = (
    r"""(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}(?:={1,2}+(?![^\s,;]))?"""
)
_CANDIDATE = f"{_AFTER_ASSIGNMENT}(?:{_QUOTED_VALUE}|{_BARE_VALUE})|{_LONG_TOKEN}"
# A value that is not itself a secret, such as a quoted command, may still contain one.
_INNER_CANDIDATE = (
    rf"""(?:^|{_AFTER_ASSIGNMENT}["']?)(?!//){_VALUE_CHAR}{{6,}}+=*+|{_LONG_TOKEN}"""
)
# The part of a match that precedes the candidate. A lookbehind cannot match unbounded whitespace.
_VALUE_PREFIX = r"""^>?\h*["']?"""
_ASSIGNMENT_SUFFIX = r"\W{0,2}\h*[=:]>?\h*\W{0,2}$"
_CONTEXT_CHARACTERS = 40
_SHORTEST_WORD, _LONGEST_WORD = 3, 6

# One feature per pattern: the rate of that transition between adjacent characters of the candidate.
_TRANSITIONS = (
    r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    r"[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    r"[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])",
    r"(.)(?=\1)",
)
# One binary feature per (field, pattern) pair: whether that field of the finding matches.
_CUES = (
    (
        "before",
        rf"(?i)(pass(word|wd|phrase)?|pwd|secret|token|key|credentials?|auth){_ASSIGNMENT_SUFFIX}|bearer $",
    ),
    (
        "before",
        rf"(?i)(commit|sha\d*|md5|checksum|digest|hash|etag|uuid|(\b|_)id)(\W{{1,4}}$|{_ASSIGNMENT_SUFFIX})",
    ),
    ("after", r"(?i)\b(dummy|fake|example|placeholder)\b"),
    ("path", r"(?i)test|fixture|example|sample|docs?/|\.md$"),
    ("path", r"(?i)config|settings|credential|\.(env|ya?ml|ini|properties)$"),
    ("candidate", f"^({'|'.join(API_KEY_FORMATS)})"),
    ("candidate", r"\h"),
    ("candidate", r"^[A-Za-z_.$]*[(\[{]+[A-Za-z_.,]*[)\]}]*$|^\w+://"),
)


def build_dictionary(docs: DataFrame, size: int = 4_096) -> list[str]:
    """Build the scanner's dictionary from the corpus's `size` most frequent short words plus `PLACEHOLDER_WORDS`."""
    pattern = rf"(?<![A-Za-z])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![A-Za-z])"
    words = docs.select(
        explode(regexp_extract_all(text_or_empty(), lit(pattern), 0)).alias("word")
    )
    top_words = (
        words.groupBy(lower("word").alias("word"))
        .count()
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    return sorted({*PLACEHOLDER_WORDS, *(row.word for row in top_words.collect())})


@dataclass(frozen=True)
class SecretScanner:
    """A random forest compiled to SQL that scores the `finding` struct by the fraction of trees voting "secret".

    Null or empty text has no secrets, and a null path is treated as empty. Each text is scored independently,
    so null ids and duplicate rows need no special handling. Empty input produces empty output.
    """

    score_sql: str
    threshold: float = 0.5

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        num_trees: int = 25,
        max_findings: int = 100_000,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on at most `max_findings` labelled findings, sampled by hash.

        Each finding has a `candidate`, the text `before` and `after` it, a `path` and `is_secret`. Rows
        missing a candidate or label are skipped. The features are the candidate's length, character
        transitions, issuer prefix and coverage by `dictionary` words, plus the path and surrounding words.
        """
        features_sql = _build_features_sql(dictionary)
        fields = [
            coalesce(name, lit("")).alias(name)
            for name in ("candidate", "before", "after", "path")
        ]
        labelled = findings.select(
            struct(*fields).alias("finding"),
            col("is_secret").cast("double").alias("label"),
        )
        sample = labelled.where("finding.candidate != '' AND label IS NOT NULL")
        sample = sample.orderBy(xxhash64("finding", "label")).limit(max_findings)
        training_data = materialize(
            sample.select(expr(features_sql).alias("features"), "label")
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=8, featureSubsetStrategy="0.5", seed=seed
        )
        forest = classifier.fit(
            training_data.coalesce(1).withColumn(
                "features", array_to_vector("features")
            )
        )
        votes_sql = " + ".join(
            _build_tree_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in forest.trees
        )
        return cls(
            f"transform(array({features_sql}), feature -> ({votes_sql}) / {num_trees})[0]"
        )

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, reviewed_findings: DataFrame | None = None
    ) -> "SecretScanner":
        """Train on synthetic findings and any `reviewed_findings`, using a dictionary built from the corpus."""
        dictionary = build_dictionary(docs)
        findings = generate_synthetic_findings(docs.sparkSession, dictionary)
        if reviewed_findings is not None:
            findings = findings.union(reviewed_findings.select(findings.columns))
        return cls.train(findings, dictionary)

    def find(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Return one row per secret with `doc_id`, `start` (zero-based character offset), `length` and `score`.

        The secret itself appears only as its `sha256` hash, so the report can be shared. Duplicate rows are
        reported once, and other columns are ignored.
        """
        text_hash = xxhash64(text_or_empty(), path_col).alias("text_hash")
        parts = docs.select(
            doc_id(), text_hash, _extract_nested_findings(path_col)
        ).select(
            "doc_id",
            "text_hash",
            posexplode(self._if_any_secret(self._judged())).alias("number", "part"),
        )
        with_lengths = parts.select(
            struct("doc_id", "text_hash").alias("document"),
            "number",
            length("part.gap").alias("gap"),
            length("part.candidate").cast("long").alias("length"),
            "part.score",
            sha2("part.candidate", 256).alias("sha256"),
        )
        end_offset = F.sum(expr("gap + coalesce(length, 0)")).over(
            Window.partitionBy("document").orderBy("number")
        )
        with_offsets = with_lengths.distinct().withColumn(
            "start", end_offset - col("length")
        )
        secrets = with_offsets.where(col("score") >= self.threshold)
        return secrets.select("document.doc_id", "start", "length", "score", "sha256")

    def redact(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Replace each secret in `text` with `REDACTION_MARKER`, preserving all rows, columns and nulls."""

        def redact_part(part: Column) -> Column:
            return concat_ws(
                "",
                part.gap,
                when(part.score >= self.threshold, REDACTION_MARKER).otherwise(
                    part.candidate
                ),
            )

        redacted_parts = transform(self._judged(), redact_part)
        text = when(col("row.text").isNotNull(), array_join(redacted_parts, "")).alias(
            "text"
        )
        columns = [
            text if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        ]
        return with_row_struct(docs, _extract_nested_findings(path_col)).select(columns)

    def _judged(self) -> Column:
        score_sql = f"if(finding.candidate IS NULL, NULL, {self.score_sql})"
        scored_finding_sql = f"struct(finding.gap AS gap, finding.candidate AS candidate, {score_sql} AS score)"

        def select_outer_or_inner(findings: Column) -> Column:
            use_outer = (F.size(findings) == 1) | (findings[0].score >= self.threshold)
            return when(use_outer, F.slice(findings, 1, 1)).otherwise(
                F.slice(findings, 2, F.size(findings))
            )

        scored = expr(
            f"transform(parts, findings -> transform(findings, finding -> {scored_finding_sql}))"
        )
        return flatten(transform(scored, select_outer_or_inner))

    def _if_any_secret(self, scored_parts: Column) -> Column:
        return let(
            scored_parts,
            lambda parts: when(array_max(parts.score) >= self.threshold, parts),
        )


def _extract_nested_findings(path_col: str) -> Column:
    """Return one array per finding: the finding itself, then its nested findings unless it is a plain token."""
    path = coalesce(col(path_col).cast("string"), lit(""))
    empty = lit("")

    def with_inner_findings(finding: Column) -> Column:
        inner = when(
            ~finding.candidate.rlike(f"^{_VALUE_CHAR}++=*+$"),
            _split_finding(finding, _INNER_CANDIDATE),
        )
        return concat(array(finding), coalesce(inner, array()))

    findings = let(
        _finding(empty, text_or_empty(), empty, empty, path),
        lambda root: _split_finding(root, _CANDIDATE),
    )
    return transform(findings, with_inner_findings).alias("parts")


def _finding(*fields: Column) -> Column:
    names = ("gap", "candidate", "before", "after", "path")
    return struct(*(field.alias(name) for field, name in zip(fields, names)))


def _split_finding(outer: Column, pattern: str) -> Column:
    """Split `outer` into one finding per match, each with its preceding `gap`, plus one for the trailing text."""

    def build_findings(split_result: Column) -> Column:
        def build_finding(gap: Column, index: Column) -> Column:
            context_length = lit(_CONTEXT_CHARACTERS)
            match = get(split_result.matches, index)
            prefix = regexp_extract(match, _VALUE_PREFIX, 0)
            before = concat(
                coalesce(get(split_result.matches, index - 1), outer.before),
                gap,
                prefix,
            )
            outer_after = when(index + 1 == F.size(split_result.matches), outer.after)
            return _finding(
                concat_ws("", when(index == 0, outer.gap), gap, prefix),
                substr(match, length(prefix) + 1),
                right(regexp_replace(before, r"\h{2,}", " "), context_length),
                left(
                    concat_ws("", get(split_result.gaps, index + 1), outer_after),
                    context_length,
                ),
                outer.path,
            )

        return transform(split_result.gaps, build_finding)

    gaps = split(outer.candidate, pattern).alias("gaps")
    matches = regexp_extract_all(outer.candidate, lit(pattern), 0).alias("matches")
    return let(struct(gaps, matches), build_findings)


def _build_features_sql(dictionary: Sequence[str]) -> str:
    """Build the SQL expression that computes the feature array for the `finding` struct."""
    words_sql = (
        ", ".join(f"'{word}'" for word in dictionary if re.fullmatch("[a-z]+", word))
        or "NULL"
    )
    word_lengths_sql = f"""transform(
        regexp_extract_all(lower(finding.candidate), '(?=(.{{1,{_LONGEST_WORD}}})).', 1),
        ahead -> array_max(filter(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), n -> left(ahead, n) IN ({words_sql}))))"""
    coverage_sql = f"""aggregate({word_lengths_sql}, named_struct('covered', 0, 'reach', 0), (so_far, n) -> named_struct(
        'covered', so_far.covered + int(greatest(so_far.reach - 1, n) > 0),
        'reach', greatest(so_far.reach - 1, n))).covered"""
    length_sql = "length(finding.candidate)"
    counts = [
        coverage_sql,
        *(f"regexp_count(finding.candidate, r'{pattern}')" for pattern in _TRANSITIONS),
    ]
    cues = [f"double(finding.{field} RLIKE r'{pattern}')" for field, pattern in _CUES]
    return f"array({', '.join([f'double({length_sql})', *(f'{count} / {length_sql}' for count in counts), *cues])})"


def _build_tree_sql(lines: Iterator[str]) -> str:
    """Compile the next subtree in the `toDebugString` `lines` into a SQL expression for its prediction."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(int(float(line.split()[-1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _build_tree_sql(lines)
    next(lines)
    return f"if(feature[{feature_index}] <= {threshold}D, {left_sql}, {_build_tree_sql(lines)})"
