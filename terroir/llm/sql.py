"""What some of the queries compute, restated as plain DuckDB SQL for the tests to compare them with."""

PAGE_ARCHIVE_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY payload) AS response_id,
        row_number() OVER (PARTITION BY payload ORDER BY page_id DESC NULLS LAST) = 1 AS is_response
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, i, 5))::INT] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(is_response, 'response', 'revisit') AS record_type, if(is_response, NULL, response_id) AS refers_to
FROM ranked
"""

SHARED_LINE_REPORT_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM numbered),
keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
shared AS (
    SELECT line_key, max(doc_id) AS owner FROM (SELECT DISTINCT line_key, doc_id FROM keyed)
    WHERE length(line_key) >= 20 GROUP BY line_key HAVING count(*) >= 3
),
judged AS (
    SELECT keyed.*, shared.line_key IS NOT NULL AND doc_id IS DISTINCT FROM owner AS dropped
    FROM keyed LEFT JOIN shared ON keyed.line_key = shared.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

CONTAMINATION_REPORT_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS span FROM benchmark),
item_windows AS (
    SELECT item_id, span,
        unnest([array_to_string(words[i : i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM items WHERE span > 0
),
doc_words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words
),
doc_windows AS (
    SELECT row_no, place, array_to_string(words[:span], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT span FROM item_windows) ON span <= len(words)
),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + span)) AS hit FROM doc_windows JOIN item_windows USING (phrase)
),
found AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (row_no)
"""

EXACT_COPY_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS MATERIALIZED (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 30),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, lang_count, count(row_no) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER of_source AS p,
        1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER of_source AS q
    FROM counts WINDOW of_source AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""

CHAT_DIGESTS_SQL = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS whole,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained,
        sum(length(role) - length(replace(role, ':', ''))) AS colons
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
    (length(replace(replace(replace(whole, '\', '\\'), '###', '\H'), '</turn>', '\E')) + colons + 12 * n_turns)::BIGINT
        AS formatted_chars
FROM joined
"""

SIMILAR_TEXT_GROUPS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT node, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word) OVER (PARTITION BY node ORDER BY place)) AS shingle
    FROM placed QUALIFY place + 1 < n_words OR n_words = 1
),
sizes AS MATERIALIZED (SELECT node, count(*) AS n FROM shingles GROUP BY node),
shared AS (
    SELECT a.node AS src, b.node AS dst, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.node = src JOIN sizes b ON b.node = dst
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reached(node, from_id) AS (
    SELECT node, doc_id FROM texts UNION SELECT dst, from_id FROM reached JOIN links ON node = src
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN (SELECT node, min(from_id) AS component_id FROM reached GROUP BY node) USING (node)
    LEFT JOIN sizes USING (node)
"""


def _leaf_digest_sql(text: str) -> str:
    fields = ("doc_id::VARCHAR", "source", "lang", "n_chars::VARCHAR", text)
    return (
        "sha256("
        + " || ".join(
            f"coalesce(strlen({field}) || ':' || {field}, '-')" for field in fields
        )
        + ")"
    )


def _parent_level_sql(level: str) -> str:
    """Every row moves from its node, at `place` among the `width` of a `tree`, to that node's parent."""
    return f"""
    SELECT row_no, tree, run_no, (width + 7) // 8, sha256(run), sha256(on_left || folded || on_right),
        siblings || on_left || on_right
    FROM (
        SELECT *, left(run, 64 * (place % 8)) AS on_left, substr(run, 64 * (place % 8) + 65) AS on_right
        FROM (SELECT *, place // 8 AS run_no FROM {level} WHERE width > 1) JOIN (
            SELECT tree, place // 8 AS run_no, string_agg(digest, '' ORDER BY place) AS run
            FROM (SELECT DISTINCT tree, place, digest FROM {level}) GROUP BY ALL
        ) USING (tree, run_no)
    )"""


DELIVERY_AUDIT_SQL = f"""
WITH RECURSIVE leaves AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS tree,
        {_leaf_digest_sql("text")} AS leaf, {_leaf_digest_sql("delivered_text")} AS delivered
    FROM (SELECT *, text AS delivered_text FROM documents)
),
in_part(row_no, tree, place, width, digest, folded, siblings) AS (
    SELECT row_no, tree, row_number() OVER (PARTITION BY tree ORDER BY doc_id NULLS FIRST, leaf) - 1,
        count(*) OVER (PARTITION BY tree), leaf, delivered, ''
    FROM leaves UNION ALL {_parent_level_sql("in_part")}
),
in_crown(row_no, tree, place, width, digest, folded, siblings) AS (
    SELECT row_no, 0, tree, max(tree) OVER () + 1, digest, folded, siblings
    FROM in_part WHERE width = 1 UNION ALL {_parent_level_sql("in_crown")}
),
firsts AS (SELECT digest AS leaf, arg_min(row_no, place) AS first_no FROM in_part GROUP BY digest)
SELECT doc_id, leaf, part.digest AS subroot, crown.digest AS root, sha256(crown.siblings) AS proof_sha256,
    crown.folded AS folded_root, crown.folded = crown.digest AS verified
FROM leaves JOIN firsts USING (leaf)
    JOIN in_part part ON part.row_no = first_no AND part.width = 1
    JOIN in_crown crown ON crown.row_no = first_no AND crown.width = 1
"""
