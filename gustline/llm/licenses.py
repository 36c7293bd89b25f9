"""Detect license names and notices by diagonal voting, using only Spark SQL functions.

Each document's word k-grams are joined to the template k-grams on their hash. Each match votes for
its *diagonal*: its position in the document minus its position in the template. An exact copy puts
all votes on one diagonal, while insertions and deletions shift later matches to a neighbouring one,
so nearby diagonals are merged. Each merged span is then verified: its matches must contain the
template's exact words, in order, and meet the coverage threshold.

Document text is read once and never shuffled. Only the matches and one small row per document are
shuffled.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, translate, xxhash64

from gustline.functions.sql import with_column_no_inline, extend, comma_join, summarize
from gustline.llm.license_templates import TEMPLATES
from gustline.sources.tables import create_local_dataframe

# Non-alphanumeric ASCII characters are word separators. Only A-Z are lowercased.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_MAP = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)

# Templates shorter than NOTICE_WORDS are phrases and must match exactly. The rest are notices,
# which tolerate an alignment drift of one word per WORDS_PER_DRIFT template words.
NOTICE_WORDS = 10
WORDS_PER_DRIFT = 5

MAX_BROADCAST_GRAMS = 200_000

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]
_TEMPLATE_COLUMNS = ["template_no", "label", "length", "width"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    gram_words: int = 3,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan documents for (label, text) `templates`; return `doc_id`, `n_words` and `spans`.

    Each verified span has `first_word` and `last_word` (zero-based), `template_no`, `label` and
    `coverage`, the fraction of template words matched in order. Spans are sorted and may overlap.

    Null text is treated as empty. Duplicate rows produce one output row; different texts with the
    same id or a null id are scanned separately. Other columns are ignored. Empty input produces
    empty output.
    """
    grams, widths = _build_template_grams(docs.sparkSession, templates, gram_words)
    group_keys = [*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal"]
    diagonals = summarize(
        _match_grams(docs, grams, widths), group_keys, votes="collect_set(position)"
    )
    spans = _verified(_merge_nearby_diagonals(diagonals), min_coverage)
    return summarize(
        spans, _DOCUMENT_COLUMNS, spans="sort_array(collect_list(span))"
    ).drop("text_hash")


def _build_template_grams(
    spark: SparkSession, templates: Sequence[tuple[str, str]], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the k-grams of all templates and their distinct widths.

    A template shorter than `gram_words` produces a single gram.
    """
    rows = []
    for template_no, (label, text) in enumerate(templates):
        words = list(
            filter(None, text.translate(str.maketrans(*_NORMALIZATION_MAP)).split(" "))
        )
        width = min(gram_words, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            gram = words[start : start + width]
            rows.append((template_no, label, len(words), width, start, gram))
    schema = "template_no int, label string, length int, width int, place int, gram array<string>"
    grams = extend(
        create_local_dataframe(spark, rows, schema), gram_hash="xxhash64(gram)"
    )
    widths = sorted({row[3] for row in rows} or {gram_words})
    return broadcast(grams) if len(rows) <= MAX_BROADCAST_GRAMS else grams, widths


def _match_grams(docs: DataFrame, grams: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per k-gram match between a document and a template.

    Rows at position 0 are always kept so that documents with no matches stay in the output.
    """
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text").withColumns(
        {
            "text_hash": xxhash64("text"),
            "folded": translate("text", *_NORMALIZATION_MAP),
        }
    )
    texts = with_column_no_inline(
        texts, "words", "array_remove(split(folded, ' '), '')"
    )
    positions = texts.selectExpr(
        "doc_id",
        "text_hash",
        "bigint(size(words)) AS n_words",
        "words",
        "explode(sequence(0, greatest(size(words) - 1, 0))) AS position",
    )
    # Spark produces the same hash for multiple arguments as for an array of those values.
    gram_exprs = (
        comma_join(f"get(words, position + {n})" for n in range(width))
        for width in widths
    )
    hash_exprs = comma_join(f"xxhash64({gram_expr})" for gram_expr in gram_exprs)
    doc_grams = extend(positions, gram_hash=f"explode(array({hash_exprs}))")
    is_match = "gram IS NOT NULL AND slice(words, position + 1, width) = gram"
    matches = doc_grams.join(grams, "gram_hash", "left").filter(
        f"position = 0 OR {is_match}"
    )
    return extend(matches, diagonal=f"if({is_match}, position - place, NULL)")


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Return one row per run of nearby diagonals.

    `hits` is sorted by position, then by the diagonal's vote count in descending order.
    """
    window_spec = f"PARTITION BY {comma_join([*_DOCUMENT_COLUMNS, 'template_no'])} ORDER BY diagonal"
    max_drift = f"if(length < {NOTICE_WORDS}, 0, length div {WORDS_PER_DRIFT})"
    runs = extend(
        diagonals.repartition(*_DOCUMENT_COLUMNS),
        opens=f"diagonal - lag(diagonal) OVER ({window_spec}) > {max_drift}",
    )
    runs = extend(runs, run_no=f"count_if(opens) OVER ({window_spec})")
    hit_lambda = "at -> named_struct('position', at, 'weakness', -size(votes), 'place', at - diagonal)"
    hits_expr = f"sort_array(flatten(collect_list(transform(votes, {hit_lambda}))))"
    return summarize(
        runs, [*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "run_no"], hits=hits_expr
    )


def _verified(runs: DataFrame, min_coverage: float) -> DataFrame:
    """Add `span` by greedily chaining matches that advance in both the document and the template.

    `span` is null if the chain does not reach the required coverage.
    """
    chain_expr = """aggregate(
        hits,
        named_struct('first', -1, 'position', -width, 'place', -width, 'covered', 0),
        (so_far, hit) -> if(
            hit.position > so_far.position AND hit.place > so_far.place,
            named_struct(
                'first', if(so_far.first < 0, hit.position, so_far.first),
                'position', hit.position,
                'place', hit.place,
                'covered', so_far.covered
                    + least(width, hit.position - so_far.position, hit.place - so_far.place)),
            so_far))"""
    span_expr = """named_struct(
        'first_word', bigint(walk.first),
        'last_word', bigint(walk.position + width - 1),
        'template_no', template_no,
        'label', label,
        'coverage', walk.covered / length)"""
    meets_coverage = (
        f"walk.covered >= length * if(length < {NOTICE_WORDS}, 1, {min_coverage})"
    )
    return extend(
        extend(runs, walk=chain_expr), span=f"if({meets_coverage}, {span_expr}, NULL)"
    )
