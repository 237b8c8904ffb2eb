"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWERCASED_DOCS = """
    SELECT doc_id, lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
"""

_WORDS = rf"SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERCASED_DOCS})"

EXACT_COPY_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(text) AS text_sha256
    FROM ({_LOWERCASED_DOCS})
    WINDOW copies AS (PARTITION BY text)
"""

NEAR_COPY_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)
        ]) AS shingle
        FROM ({_WORDS}) WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), meetings AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ), links AS (
        SELECT one, other FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
    ), reach (doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
    ), components AS (
        SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id
    )
    SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept,
           count(*) OVER (PARTITION BY component_id) AS group_size
    FROM sizes JOIN components USING (doc_id)
"""

WORD_BASELINE = f"""
    WITH tokens AS (
        SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM ({_WORDS})
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE doc_id IN (SELECT doc_id FROM training_ids) GROUP BY token
    )
    SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

STRONGEST_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS piece FROM ({_LOWERCASED_DOCS}))
    ), counts AS (
        SELECT lang, phrase, size, count(*) AS f
        FROM (SELECT lang, size, unnest([
                  array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
              ]) AS phrase
              FROM pieces, range(1, 6) sizes(size))
        GROUP BY ALL HAVING f >= 100
    ), cuts AS (
        SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
        FROM counts own
        WHERE NOT EXISTS (
            FROM counts longer
            WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
              AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
    ), scored AS (
        SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
               (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts
        JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
        JOIN counts rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
        JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) totals ON totals.lang = cuts.lang
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
    )
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
    FROM scored QUALIFY rank <= 2000
"""
