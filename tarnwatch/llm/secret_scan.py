"""Detects credentials in text: broad regexes find candidates, and a random forest filters false positives.

The forest is trained on manually labelled findings. Its features are a candidate's length,
character class transitions, dictionary word coverage, file path and surrounding words.
Everything runs as SQL expressions and Spark ML stages, without Python workers.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tarnwatch.functions.values import first_matching_label, literal, seeded_hash
from tarnwatch.llm.samples import bottom_k_sample
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    aggregate_by,
)
from tarnwatch.runtime import materialize, materialize_with_metrics

MAX_EXAMPLES = 20_000
MIN_PROBABILITY = 0.5

_CONTEXT_CHARS = 80
_CONTEXT_VOCAB_SIZE = 96
_TRAINING_TASKS = 8

# Any value assigned to a name with one of these suffixes is a candidate.
CREDENTIAL_NAMES = (
    "credential",
    "key",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pin",
    "pwd",
)
CREDENTIAL_NAMES += ("secret", "token")

# The candidate value is the match without group 1, which captures the separator after the name.
_CANDIDATE_PATTERN = literal(
    "|".join(
        (
            # A quoted or unquoted value of any length after a credential name, with any spacing.
            r"""(?<=\w)(?=["']?[ \t]*+[=:])"""
            rf"(?<=(?i:{'|'.join(CREDENTIAL_NAMES)})[sS]?\d{{0,2}})"
            r"""(["']?[ \t]*+(?>=>|:=|[=:])[ \t]*+["']?+)(?!-----BEGIN |//|[\w+.-]++://)"""
            r"""(?:(?<=")(?:[^"\\\r\n]++|\\.)++(?=")|(?<=')[^'\r\n]++(?=')"""
            r"""|(?<!["'])[^\s"'=,;]++(?<![:(\[])=*+)""",
            # A private key block, a JSON Web Token, or any long token that is not a plain word.
            r"(?<![\w+/-])(?:"
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[A-Za-z0-9+/=]++(?=[\r\n-]|$))*+"
            r"(?:\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
            r"|eyJ[\w-]++\.[\w-]++\.[\w-]++"
            r"|(?=[\w+/-]{16})(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?![\w+/-]))"
            r"[\w+/-]++(?:={1,2}+(?![\w\x22']\w))?)",
            # A quoted or unquoted value in any assignment, or the password in a URL.
            rf"""(?<=[=:"'])(?:(?<=[=:][ \t]{{0,{_CONTEXT_CHARS}}}["'])[^\s"']{{8,}}+(?=["'])"""
            r"""|(?<==)[^\s"'=,;]{8,}+"""
            r"|(?<=://[^\s:/@]{1,64}:)[^\s:/@]{4,}+(?=@))",
            # An unquoted value after a colon or spaces, as in YAML and INI files. URLs, calls and
            # nested keys are skipped so that the values inside or after them can still match.
            rf"(?<=[: \t])(?<=:|[=: \t][ \t])(?=\S)(?<=[=:][ \t]{{0,{_CONTEXT_CHARS}}})"
            r"""(?!//|[\w+.-]++://)[^\s"'=,;]{8,}+(?<![:(\[])"""
            r"""(?![ \t]*+=[ \t]*+["']?[^\s"'=,;]{8})""",
        )
    )
)

_IS_ASSIGNED = "before RLIKE " + literal(r"""(?:[=:]|=>)[ \t]*["']?$""")
_IS_IN_URL = "before || left(value, 2) RLIKE " + literal(
    r"(?:https?://|www\.|data:)\S*$"
)

# Words that are common in identifiers, placeholders and example values.
DICTIONARY = tuple("""
    access account admin api app application auth base bucket build button cache change check class
    client code config connection content context controller create data database default delete
    demo dev dummy enable env error event example factory fake false file form get handler header
    here host http image index input insert item java key lib list load local login main manager max
    message model module name none null number object password path placeholder production project
    provider public read redacted replace request resource response sample secret server service
    session set settings size source src static string system test text time todo token true type
    update user util value version view window write xxx your
    """.split())

# Context keywords that suggest a credential, and those that suggest a false positive.
_CREDENTIAL_KEYWORDS = " ".join(
    ["api apikey auth authorization bearer", *CREDENTIAL_NAMES]
)
_BENIGN_KEYWORDS = (
    "card checksum commit digest etag example hash id integrity md order sha uuid"
)

# Path keywords for configuration files, and for files that contain dummy or public values.
_CONFIG_PATH_KEYWORDS = (
    "conf config credentials deploy env ini pem prod properties secrets settings ssh"
)
_BENIGN_PATH_KEYWORDS = (
    "doc docs example examples fixtures lock md mock sample spec sum test tests"
)

_FINDING_COLUMNS = ("value", "before", "after", "path")


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Extract all candidate credentials from the full ``text`` of each document.

    Returns ``doc_id``, ``path``, the ``value``, its character offsets ``start`` and ``end``
    (zero-based, end exclusive), and the same-line context ``before`` and ``after`` it, up to the
    adjacent candidate. The ``path`` argument names the file path column; null paths are treated as
    empty. Null and empty texts yield no candidates, and very long texts are scanned in full.
    Duplicate rows are reported once, null ids are preserved, and other columns are not read.

    A value assigned to one of the :data:`CREDENTIAL_NAMES` matches regardless of length and spacing.
    Values assigned to other names need at least eight characters, and standalone tokens sixteen.
    """
    matching_docs = select_columns(
        docs, "doc_id", path=f"coalesce(string(`{path}`), '')", text="string(text)"
    ).filter(f"text RLIKE {_CANDIDATE_PATTERN}")
    extracted = with_columns_no_inline(
        matching_docs,
        text_hash="xxhash64(text)",
        found=f"regexp_extract_all(text, {_CANDIDATE_PATTERN}, 0)",
        openings=f"regexp_extract_all(text, {_CANDIDATE_PATTERN}, 1)",
        gaps=f"split(text, {_CANDIDATE_PATTERN})",
    )
    prefix_expr = (
        rf"right(gaps[i], {_CONTEXT_CHARS}) || regexp_replace(openings[i], r'\s+', ' ')"
    )
    structs_expr = rf"""transform(found, (whole, i) -> named_struct(
        'number', i, 'value', substr(whole, length(openings[i]) + 1),
        'advance', length(gaps[i]) + length(whole),
        'before', substring_index(right({prefix_expr}, {_CONTEXT_CHARS}), '\n', -1),
        'after', substring_index(left(gaps[i + 1], {_CONTEXT_CHARS}), '\n', 1)))"""
    candidates = extracted.selectExpr(
        "doc_id", "text_hash", "path", f"inline({structs_expr})"
    ).distinct()
    end_expr = (
        "sum(advance) OVER (PARTITION BY doc_id, text_hash, path ORDER BY number)"
    )
    return select_columns(
        candidates,
        "doc_id",
        *_FINDING_COLUMNS,
        start=f"{end_expr} - length(value)",
        end=end_expr,
    )


def _words(text_expr: str) -> str:
    """Build a SQL expression that tokenizes ``text_expr`` into lowercase words, splitting camel case."""
    spaced_expr = f"regexp_replace({text_expr}, '(?<=[a-z])(?=[A-Z])', ' ')"
    return rf"regexp_extract_all(lower({spaced_expr}), r'\p{{L}}+', 0)"


def _contains_any(words_expr: str, keywords: str) -> str:
    return f"int(arrays_overlap({words_expr}, split({literal(keywords)}, ' ')))"


def _numeric_feature_exprs(dictionary: Sequence[str]) -> dict[str, str]:
    """Return the SQL expression for each numeric feature, keyed by feature name."""

    def per_char(count_expr: str) -> str:
        return f"({count_expr}) / greatest(length(value), 1)"

    def match_rate(column: str, pattern: str) -> str:
        return per_char(f"regexp_count({column}, {literal(pattern)})")

    longest_first = sorted(
        {word.lower() for word in dictionary}, key=lambda w: (-len(w), w)
    )
    dictionary_pattern = literal("|".join(map(re.escape, longest_first)))
    return {
        "n_chars": "length(value)",
        "digit_share": match_rate("shape", "0"),
        "upper_share": match_rate("shape", "A"),
        "symbol_share": match_rate("shape", "[^aA0]"),
        "hex_share": match_rate("value", "[0-9a-fA-F]"),
        "case_changes": match_rate("shape", "a(?=A)|A(?=a)"),
        "digit_changes": match_rate("shape", "[aA](?=0)|0(?=[aA])"),
        "symbol_changes": match_rate("shape", "[aA0](?=[^aA0])|[^aA0](?=[aA0])"),
        "doubled_chars": match_rate("value", r"(.)(?=\1)"),
        "dictionary_coverage": per_char(
            f"length(lower(value)) - length(regexp_replace(lower(value), {dictionary_pattern}, ''))"
        ),
        "is_assigned": f"int({_IS_ASSIGNED})",
        "is_quoted": "int(right(before, 1) IN (chr(34), chr(39)))",
        "is_in_link": f"int({_IS_IN_URL} OR endswith(before, 'base64,'))",
        "is_url_password": "int(startswith(after, '@'))",
        "credential_cue": _contains_any("words_before", _CREDENTIAL_KEYWORDS),
        "harmless_cue": _contains_any("words_before", _BENIGN_KEYWORDS),
        "settings_path": _contains_any("path_words", _CONFIG_PATH_KEYWORDS),
        "harmless_path": _contains_any("path_words", _BENIGN_PATH_KEYWORDS),
    }


def with_features(
    findings: DataFrame, dictionary: Sequence[str] = DICTIONARY
) -> DataFrame:
    """Add the numeric features and a ``context`` array of neighbouring words and path tokens."""
    alphabet = string.ascii_lowercase + string.ascii_uppercase + string.digits
    tokenized = with_columns_no_inline(
        findings,
        shape=f"translate(value, '{alphabet}', '{'a' * 26}{'A' * 26}{'0' * 10}')",
        words_before=f"slice(reverse({_words('before')}), 1, 3)",
        words_after=f"slice({_words('after')}, 1, 2)",
        path_words=_words("path"),
    )
    token_columns = ("words_before", "words_after", "path_words")
    tagged_tokens = ", ".join(
        f"transform({column}, word -> '{column} ' || word)" for column in token_columns
    )
    return with_columns_no_inline(
        tokenized,
        context=f"concat({tagged_tokens})",
        **_numeric_feature_exprs(dictionary),
    )


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and its dictionary; ``forest`` is None if training lacked either class."""

    forest: PipelineModel | None
    dictionary: Sequence[str] = DICTIONARY

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each finding is a credential, or 1 if no forest was fitted."""
        if self.forest is None:
            return with_columns(findings, probability="1D")
        inputs = _fill_null_fields(findings, finding="struct(*)")
        predictions = self.forest.transform(with_features(inputs, self.dictionary))
        scored_finding = predictions["finding"].withField(
            "probability", vector_to_array("probability")[1]
        )
        return predictions.select(scored_finding.alias("finding")).select("finding.*")


def _fill_null_fields(findings: DataFrame, **extra_columns: str) -> DataFrame:
    return select_columns(
        findings,
        **{n: f"coalesce(string({n}), '')" for n in _FINDING_COLUMNS},
        **extra_columns,
    )


def train_secret_model(
    findings: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train a classifier on ``value``, ``before``, ``after`` and ``path`` with the label ``is_secret``.

    Uses at most ``max_examples`` distinct findings, sampled by hash. Unlabelled rows are ignored,
    and other nulls are treated as empty strings. Unless both classes are present, no forest is
    fitted and the model filters nothing, so a scan reports every candidate.
    """
    labelled = _fill_null_fields(
        findings.filter("is_secret IS NOT NULL"), label="double(is_secret)"
    )
    sample_hash = seeded_hash(labelled.columns, seed, "secret examples")
    sampled = bottom_k_sample(
        materialize(with_columns(labelled, draw=sample_hash)), max_examples
    )
    partitioned = sampled.repartition(_TRAINING_TASKS).sortWithinPartitions("draw")
    examples, metrics = materialize_with_metrics(
        with_features(partitioned, dictionary), has_both="min(label) < max(label)"
    )
    if not metrics.has_both:
        return SecretModel(None, dictionary)

    word_counts = aggregate_by(
        select_columns(examples, word="explode(context)"), ["word"], n="count(*)"
    )
    top_words = (
        word_counts.orderBy(word_counts["n"].desc(), "word")
        .limit(_CONTEXT_VOCAB_SIZE)
        .collect()
    )
    stages = [
        CountVectorizerModel.from_vocabulary(
            [row.word for row in top_words] or [""],
            "context",
            "context_words",
            binary=True,
        ),
        VectorAssembler(
            inputCols=[*_numeric_feature_exprs(dictionary), "context_words"],
            outputCol="features",
        ),
        RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        ),
    ]
    return SecretModel(Pipeline(stages=stages).fit(examples), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: str = "path",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Classify the candidates from :func:`find_candidates`, returning one row per candidate.

    Returns ``doc_id``, ``path``, ``start``, ``end``, ``kind``, ``probability`` and ``is_secret``,
    which is true at or above ``min_probability``. The values are omitted so that the report cannot
    leak credentials; use the offsets to locate them. Empty input produces an empty report.
    """
    kind = first_matching_label(
        {
            "private_key": "startswith(value, '-----BEGIN')",
            "web_token": r"value RLIKE r'^eyJ[^.]*\.'",
            "url_password": "endswith(before, ':') AND startswith(after, '@')",
            "assigned_value": _IS_ASSIGNED,
        },
        "bare_token",
    )
    scored = model.judge(with_columns(find_candidates(docs, path), kind=kind))
    report_columns = ("doc_id", "path", "start", "end", "kind", "probability")
    return select_columns(
        scored, *report_columns, is_secret=f"probability >= {literal(min_probability)}"
    )
