"""DuckDB SQL equivalents of the jobs in :mod:`nthwise.jobs.text`."""

from nthwise.jobs.inputs_sql import IS_VALID_LABEL, held_out, naive_bayes_ctes

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}.:\x27\x{B7}\x{2018}\x{2019}"


def _tokenize_sql(text: str) -> str:
    # DuckDB lowercases each character independently, so handle the dotted capital I and the final sigma first.
    final_sigma = f"([{_CASED}][{_CASE_IGNORABLE}]*)Σ([{_CASE_IGNORABLE}]*(?:$|[^{_CASED}{_CASE_IGNORABLE}]))"
    lowered = rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '{final_sigma}', '\1ς\2', 'g'))"
    return rf"""CASE WHEN regexp_full_match({text}, '[ \t-\r]+') THEN []
        ELSE string_split(rtrim(regexp_replace({lowered}, '[\t-\r]', ' ', 'g'), ' '), ' ') END"""


def _multiply_uint32(expr: str, factor: int) -> str:
    return f"(({expr})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left_uint32(expr: str, bits: int) -> str:
    return f"({_multiply_uint32(expr, 1 << bits)} + (({expr})::UBIGINT >> {32 - bits}))"


def _murmur3_mix_k1(word: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(word, 0xCC9E2D51), 15), 0x1B873593
    )


def _hashed_token_ctes(source: str) -> str:
    """Build CTEs that tokenize ``source`` (``texts``) and hash each token occurrence (``uses``).

    The hash is MurmurHash3 (x86, 32-bit, seed 42). All widths used here are powers of two, so signed and unsigned
    hashes map to the same feature index.
    """
    mix_h1 = f"({_multiply_uint32(_rotate_left_uint32(f'xor(state, {_murmur3_mix_k1("word")})', 13), 5)} + {0xE6546B64}::UBIGINT)"
    return f"""
    texts AS (SELECT id, label::DOUBLE AS label, {_tokenize_sql("text")} AS tokens FROM {source}),
    token_uses AS (SELECT id, label, unnest(tokens) AS token FROM texts),
    token_words AS (
        SELECT token, size, list_transform(range(0, size, 4), lambda start: list_sum(list_transform(
            range(start, least(start + 4, size)),
            lambda place: ('0x' || digits[2 * place + 1:2 * place + 2])::BIGINT << (8 * (place - start))
        ))::UBIGINT) AS words
        FROM (SELECT DISTINCT token, hex(encode(token)) AS digits, strlen(token) AS size FROM token_uses)),
    absorbed AS (
        SELECT token, size, coalesce(words[size // 4 + 1], 0) AS rest,
               list_reduce(words[1:size // 4], lambda state, word: {_multiply_uint32(mix_h1, 1)}, 42::UBIGINT) AS state
        FROM token_words),
    hashes AS (
        SELECT token, xor(xor(state, {_murmur3_mix_k1("rest")}), size::UBIGINT) AS h1,
               {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2, {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
               xor(h3, h3 >> 16)::BIGINT AS hashed
        FROM absorbed),
    uses AS (SELECT id, label, token, (hashed % 262144)::INT AS feature FROM token_uses JOIN hashes USING (token)),
    examples AS (
        SELECT id, label, CASE WHEN tokens IS NOT NULL THEN coalesce(listed, []) END AS active
        FROM texts LEFT JOIN (SELECT id, list(DISTINCT feature) AS listed FROM uses GROUP BY id) USING (id))"""


_LANGUAGES = "['de', 'en', 'es', 'fr']"
_LISTINGS = _hashed_token_ctes(
    "(SELECT listing_id AS id, label, name AS text FROM listings)"
)
_DOCUMENTS = _hashed_token_ctes(
    f"(SELECT doc_id AS id, list_position({_LANGUAGES}, lang) - 1 AS label, text FROM documents)"
)

TOKENIZE_NAMES = (
    f"SELECT listing_id, {_tokenize_sql('name')} AS tokenized_name FROM listings"
)

HASH_NAME_TERMS = f"""
WITH {_LISTINGS},
vectors AS (
    SELECT id, list(feature ORDER BY feature) AS features, list(n ORDER BY feature) AS sizes
    FROM (SELECT id, feature, count(*)::DOUBLE AS n FROM uses GROUP BY ALL) GROUP BY id)
SELECT id AS listing_id, CASE WHEN tokens IS NOT NULL THEN coalesce(features, []) END AS indices,
       CASE WHEN tokens IS NOT NULL THEN coalesce(sizes, []) END AS counts
FROM texts LEFT JOIN vectors USING (id)"""

CLASS_TOKEN_COUNTS = f"""
WITH {_LISTINGS}
SELECT label, token, count(DISTINCT id) AS set_rows, count(*) AS occurrences
FROM token_uses WHERE {IS_VALID_LABEL} GROUP BY ALL"""

HASH_COLLISIONS = f"""
WITH {_LISTINGS}
SELECT feature, count(*) AS tokens, sum(n)::BIGINT AS occurrences, first(token ORDER BY n DESC, token) AS top_token
FROM (SELECT feature, token, count(*) AS n FROM uses GROUP BY ALL) GROUP BY feature HAVING count(*) > 1"""

TEXT_CLASSIFY = f"""
WITH {_LISTINGS}, {naive_bayes_ctes("examples", "examples", 262144)}
SELECT listing_id, prediction, score FROM listings LEFT JOIN winners ON id = listing_id"""

DOCUMENT_CLASSIFY_HOLDOUT = f"""
WITH {_DOCUMENTS}, {naive_bayes_ctes(*held_out("examples"), 262144)}
SELECT doc_id, lang, {_LANGUAGES}[prediction::INT + 1] AS predicted_lang, score
FROM documents JOIN winners ON id = doc_id"""

HASH_WIDTH_SEARCH = f"""
WITH {_LISTINGS},
narrowed AS (
    SELECT id, label, width, list_distinct(list_transform(active, lambda feature: feature % width)) AS active
    FROM (SELECT *, unnest([256, 4096, 32768, 262144]) AS width FROM examples)),
{naive_bayes_ctes(*held_out("narrowed"), "model", model="width")}
SELECT model AS width, count(*) AS tested, count(*) FILTER (prediction = truth) AS correct
FROM winners GROUP BY model"""
