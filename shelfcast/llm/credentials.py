"""Secret scanning using only Spark expressions: a broad regex extracts candidates and a random forest scores them.

The forest is trained with MLlib and compiled to SQL, so each document is scanned and redacted within its own
row, without Python UDFs or a shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.corpus import hash_sample, store
from shelfcast.sources.scratch import temporary

MASK = "[SECRET]"

# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = """
    access account admin api app auth base build cache change class client code config create data default
    dummy enable env error example false field file get handler here host http index info insert item key
    list load local log main manager message model module name new none null number object option pass path
    placeholder private process public read redacted replace request response result sample secret server
    service session set source state string system table test text the time token true type update url user
    util value version word write your
""".split()
# Context keywords that indicate a password, any credential, a non-secret identifier, or an example value.
PASSWORD_WORDS = "pass(?!age|ed|enger|ing|ion)|pwd|secret(?!ar)"
CREDENTIAL_WORDS = rf"{PASSWORD_WORDS}|auth(?!ors?\b)|bearer|credential|(?<!hoc|mon|tur)key(?!board|word)|token"
IDENTIFIER_WORDS = (
    r"base64|checksum|commit|digest|etag|hash|\bid\b|_id\b|integrity|invoice|md5|number|order|playlist|reference"
    r"|revision|serial|sha\d|ticket|tracking|uuid|version"
)
EXAMPLE_WORDS = "dummy|example|fake|placeholder|sample"
# Prefixes of well-known service keys and of private key blocks.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsru]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abprs]-|eyJ|-----BEGIN"
# Path patterns for tests and documentation, lock files, and config files.
EXAMPLE_PATHS = r"(?<![a-z])(tests?|specs?|docs?|examples?|fixtures?|readme)(?![a-z])"
CHECKSUM_PATHS = r"[.-]lock\b|\.sum$"
CONFIG_PATHS = r"config|settings|secrets|\.(env|ini|properties|toml|ya?ml)$"

_KEY_BLOCK = r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*+-----END [A-Z ]*PRIVATE KEY-----"
_ASSIGNED_VALUE = r"""(?<=[:=] ?["']?)(?!//)[^\s"'<>,;&=:]{8,}+(?:=++(?!\w))?"""
_LONG_TOKEN = r"(?=[\w+/-]{16})(?=.[a-z_+/-]*+[A-Z0-9])[\w+/-]++(?:=++(?![\w\"']))?"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,256}:)[^\s/]+(?=@)"
# A name containing a credential keyword, the separator, and the full value: quoted, in an XML element, or unquoted.
_CREDENTIAL_NAME = rf"""(?=[\w-]++["']?[ \t]*+[:=]|(?<=<))(?=[\w-]*?(?i:{CREDENTIAL_WORDS}))[A-Za-z_-]*+\d{{0,3}}+[A-Za-z_-]*+"""
_KEY_VALUE_SEPARATOR = r"""["']?[ \t]*+(?:=>|:=|[:=](?![:=]|//))(?:\s*+["']|[ \t]*+(?i:basic +|bearer +)?+)|(?: [^<>]*+)?>"""
_WHOLE_VALUES = [
    r"""(?<=")(?:[^"\\\n]++|\\.)++""",
    r"""(?<=')(?:[^'\\\n]++|\\.)++""",
    r"(?<=[^=]>)[^<]++(?=</)",
    r"""(?<![^=]>)(?:[^\s"'<>,;&]++|[,;&](?![\w ]{1,32}+=|[\s"']|$))++""",
]
# The only capture group is a prefix (name and separator) that is not part of the candidate value.
CANDIDATE = (
    rf"(?<![\w+/-])(?:({_CREDENTIAL_NAME}(?>{_KEY_VALUE_SEPARATOR}))(?:{_KEY_BLOCK}|{'|'.join(_WHOLE_VALUES)})"
    rf"|{_KEY_BLOCK}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)
# Matches values that look like code: a variable, a template, a function call, or a dotted or underscored name.
_CODE = r"^(?:\$[{(]|\$[A-Za-z_]++$|\{\{|[A-Za-z_.]{3,}+[(\[][\w.()\]]*+$|[A-Za-z]++(?:[._][A-Za-z]++)++\W?$)"

_CONTEXT_CHARS = 32
_ADDRESS_CHARS = 300
_TREE_DEPTH = 12


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL that maps a ``features`` array to the fraction of trees predicting a secret."""

    sql: str


def train_secret_forest(
    findings: DataFrame, max_examples: int = 100_000, trees: int = 31
) -> SecretForest:
    """Train a random forest on a sample of at most ``max_examples`` distinct labelled findings.

    A finding has a ``value``, the text ``before`` and ``after`` it, the ``path`` of its document and ``is_secret``.
    Rows with a null value or label are dropped. If none remain, the model classifies every candidate as a secret.
    """
    columns = [
        F.col(name).cast("string") for name in ("value", "before", "after", "path")
    ]
    labelled = findings.select(
        *columns, F.col("is_secret").cast("double").alias("label")
    )
    sample = hash_sample(
        store(labelled).dropna(subset=["value", "label"]).fillna("").distinct(),
        max_examples,
    )
    with temporary(
        sample.select(_features(*columns).alias("features"), "label")
    ) as examples:
        if examples.isEmpty():
            return SecretForest("1D")
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=_TREE_DEPTH, featureSubsetStrategy="0.5", seed=0
        )
        model = classifier.fit(
            examples.coalesce(1).withColumn("features", array_to_vector("features"))
        )
    return _compile_forest(model.toDebugString)


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate that scores at least ``threshold``, omitting the secret value.

    Returns ``doc_id``, the zero-based ``start`` and the ``length`` in code points, the ``score``, and a
    ``fingerprint`` that identifies the same secret elsewhere. ``version``, the ``xxhash64`` of text and path,
    distinguishes rows that share an id. ``path_col`` names the column holding the document's path, where null means
    unknown. Null and empty texts have no findings, and long texts are scanned in full. Duplicate rows are reported
    once, null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", F.col("text").cast("string"), F.col(path_col).alias("path")
    )
    scanned = _with_candidates(texts, "candidates", forest, "path")
    exploded = scanned.select(
        "doc_id",
        F.xxhash64("text", "path").alias("version"),
        F.posexplode("candidates"),
    )
    candidates = exploded.select(
        "doc_id",
        "version",
        "pos",
        F.length("col.before").alias("gap"),
        F.length("col.value").cast("long").alias("length"),
        "col.score",
        F.sha2("col.value", 256).alias("fingerprint"),
    ).distinct()
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "version").orderBy("pos")
    )
    findings = candidates.withColumn("start", end - F.col("length")).where(
        F.col("score") >= threshold
    )
    return findings.select(
        "doc_id", "start", "length", "score", "fingerprint", "version"
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, and add or overwrite ``n_secrets`` with the count.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged, long
    texts are scanned in full, and empty input returns no rows.
    """
    scanned = _with_candidates(
        docs.withColumn("text", F.col("text").cast("string")),
        "n_secrets",
        forest,
        path_col,
    )
    candidates = F.col("n_secrets")
    fragments = F.transform(
        candidates,
        lambda c: F.concat(
            c.before, F.when(c.score >= threshold, MASK).otherwise(c.value)
        ),
    )
    redacted = F.concat(
        F.array_join(fragments, ""), F.try_element_at(candidates, F.lit(-1)).after
    )
    count = F.size(F.filter(candidates, lambda c: c.score >= threshold))
    return scanned.withColumns(
        {"text": F.coalesce(redacted, "text"), "n_secrets": F.greatest(count, F.lit(0))}
    )


def _with_candidates(
    docs: DataFrame, output_col: str, forest: SecretForest, path_col: str
) -> DataFrame:
    """Set ``output_col`` to an array of candidates: ``value``, ``score``, and the text ``before`` and ``after``."""
    path = F.coalesce(F.col(path_col).cast("string"), F.lit(""))

    def extract_candidates(matches: Column) -> Column:
        def featurize_matches(parts: Column) -> Column:
            def add_context(match: Column, index: Column) -> Column:
                prefix = parts.leads[index]
                after = parts.gaps[index + 1]
                value = F.substr(match, F.length(prefix) + 1)
                before = F.concat(parts.gaps[index], prefix)
                # Collapse whitespace between a name and its value to a single space.
                context = F.concat(
                    F.right(parts.gaps[index], F.lit(_ADDRESS_CHARS)),
                    F.regexp_replace(prefix, r"\s+", " "),
                )
                return F.struct(
                    value.alias("value"),
                    before.alias("before"),
                    after.alias("after"),
                    context.alias("near"),
                )

            def add_features(candidate: Column) -> Column:
                return candidate.withField(
                    "features",
                    _features(candidate.value, candidate.near, candidate.after, path),
                )

            return F.transform(F.transform(matches, add_context), add_features)

        prefixes = F.regexp_extract_all("text", F.lit(CANDIDATE), 1).alias("leads")
        parts = F.struct(F.split("text", CANDIDATE).alias("gaps"), prefixes)
        return F.when(
            F.size(matches) > 0, F.transform(F.array(parts), featurize_matches)[0]
        )

    # Passing an expression through a one-element array evaluates it once, however often it is referenced.
    candidates = F.transform(
        F.array(F.regexp_extract_all("text", F.lit(CANDIDATE), 0)), extract_candidates
    )[0]
    score_sql = f"transform(array(own.features), features -> {forest.sql})[0]"
    scored = F.expr(
        f"transform({output_col}, own -> struct(own.value, own.before, own.after, {score_sql} AS score))"
    )
    return docs.withColumn(output_col, candidates).withColumn(output_col, scored)


def _features(value: Column, before: Column, after: Column, path: Column) -> Column:
    length = F.greatest(F.length(value), F.lit(1))
    left_context = F.lower(
        F.substring_index(F.right(before, F.lit(_CONTEXT_CHARS)), "\n", -1)
    )
    right_context = F.lower(
        F.substring_index(F.left(after, F.lit(_CONTEXT_CHARS)), "\n", 1)
    )
    url_context = F.right(before, F.lit(_ADDRESS_CHARS))
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    features = [
        length,
        F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) / length,
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[0-9a-fA-F]"),
        match_ratio("[^a-zA-Z0-9]"),
        match_ratio(dictionary_pattern),
        value.rlike(f"^(?:{KEY_PREFIXES})"),
        value.rlike(_CODE),
        value.rlike(r"^(?:\w+://|~?/[a-z.]+/)"),
        value.rlike(r"^[A-Z][a-z]+ [a-z ]+\W?$"),
        url_context.rlike(r"(?:://|www\.|[?&]\w+=)\S*+\z"),
        url_context.rlike(r"://[^\s:/@]*+:\z") & after.startswith("@"),
        left_context.rlike(PASSWORD_WORDS),
        *[
            F.lower(path).rlike(pattern)
            for pattern in (EXAMPLE_PATHS, CHECKSUM_PATHS, CONFIG_PATHS)
        ],
        left_context.rlike(CREDENTIAL_WORDS),
        left_context.rlike(IDENTIFIER_WORDS),
        F.concat_ws(" ", left_context, F.lower(value), right_context).rlike(
            EXAMPLE_WORDS
        ),
        left_context.rlike("""[:=>] ?["']?$"""),
        left_context.rlike("""["'>]$"""),
    ]
    return F.array(*[feature.cast("double") for feature in features])


def _compile_forest(debug_string: str) -> SecretForest:
    """Compile the trees to SQL over four constant arrays, so query planning time does not grow with forest size.

    The debug string lists the nodes in preorder. A leaf points to itself and stores its prediction in place of
    a split threshold.
    """
    nodes, roots, stack = [], [], []
    matches = re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)
    for node_id, (feature, threshold, vote) in enumerate(matches):
        if not nodes or nodes[-1]["left"] != node_id:
            if stack:
                stack.pop()["right"] = node_id
            else:
                roots.append(node_id)
        nodes.append(
            {
                "feature": feature or 0,
                "cut": threshold or vote,
                "left": node_id if vote else node_id + 1,
                "right": node_id,
            }
        )
        if not vote:
            stack.append(nodes[-1])

    def to_array(field: str, dtype: str = "int") -> str:
        return f"CAST(split('{','.join(str(node[field]) for node in nodes)}', ',') AS array<{dtype}>)"

    thresholds = to_array("cut", "double")
    next_node = f"IF(features[{to_array('feature')}[node]] <= {thresholds}[node], {to_array('left')}[node], {to_array('right')}[node])"
    leaf = f"aggregate(sequence(1, {_TREE_DEPTH}), root, (node, level) -> {next_node})"
    votes = f"aggregate(array({', '.join(map(str, roots))}), 0D, (votes, root) -> votes + {thresholds}[{leaf}])"
    return SecretForest(f"{votes} / {len(roots)}")
