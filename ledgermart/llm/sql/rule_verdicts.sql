WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless_words,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *,
           n_words < 50 AS too_short,
           100 * n_repeat_words > 50 * n_words AS repeated_phrases,
           n_words > 100000 AS too_long,
           word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS odd_word_length,
           10 * n_symbols > n_words AS symbol_heavy,
           10 * n_dup_lines > 3 * n_lines AS repeated_lines,
           10 * n_bullet_lines > 9 * n_lines AS mostly_bullets,
           10 * n_ellipsis_lines > 3 * n_lines AS trailing_ellipses,
           5 * n_letterless_words > n_words AS few_letters,
           5 * n_capitals > 2 * word_chars AS shouting
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       too_short OR repeated_phrases AS base_failed,
       NOT (base_failed OR symbol_heavy OR repeated_lines OR few_letters OR shouting)
           AND too_long::INT + odd_word_length::INT + mostly_bullets::INT + trailing_ellipses::INT <= 1 AS kept,
       n_capitals, n_letterless_words, n_lines, n_bullet_lines, n_ellipsis_lines,
       (too_short::INT + 2 * repeated_phrases::INT + 4 * too_long::INT + 8 * odd_word_length::INT
        + 16 * symbol_heavy::INT + 32 * repeated_lines::INT + 64 * mostly_bullets::INT
        + 128 * trailing_ellipses::INT + 256 * few_letters::INT + 512 * shouting::INT)::BIGINT AS failures,
       '2' AS policy_version
FROM judged
