"""Brute-force DuckDB SQL reference queries for the deduplication reports.

The queries assume that ``doc_id`` is non-null and unique.
"""

import string

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"


def _ascii_lower(sql_expr: str) -> str:
    return (
        f"translate({sql_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


REPEATED_PASSAGES = f"""
with words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n
    from (select doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) as words from documents)
), windows as (
    select *, md5(string_agg(word, ' ') over (
        partition by doc_id order by place rows between current row and 49 following
    )) as content
    from words
), repeats as (
    select *, place + 49 <= n and min(doc_id) over (partition by content) < doc_id as starts_repeat
    from windows
), judged as (
    select *, bool_or(starts_repeat) over (
        partition by doc_id order by place rows between 49 preceding and current row
    ) as removed
    from repeats
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), ''))
           as kept_sha256
from documents left join judged using (doc_id)
group by doc_id
"""

_LINE_KEY = _ascii_lower(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

SHARED_LINES = f"""
with lines as (
    select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as place
    from (select doc_id, string_split({_TEXT}, chr(10)) as lines from documents)
), keyed as (
    select *, {_LINE_KEY} as line_key from lines
), owners as (
    select line_key, max(doc_id) as owner from keyed where length(line_key) >= 20
    group by line_key having count(distinct doc_id) >= 3
), judged as (
    select *, coalesce(owner != doc_id, false) as dropped
    from keyed left join owners using (line_key)
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (not dropped), ''))
           as kept_sha256
from judged
group by doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive shingles as (
    select distinct doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        for place in generate_series(1, greatest(len(words) - 4, sign(len(words))))
    ]) as shingle
    from (select doc_id, regexp_extract_all({_ascii_lower(_TEXT)}, {_WORD_PATTERN}) as words from documents)
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id)
    group by doc_id
), links as (
    select a.doc_id, b.doc_id as other
    from (from shingles join sizes using (doc_id)) a
    join (from shingles join sizes using (doc_id)) b using (shingle)
    group by a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    having 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached as (
    select doc_id, doc_id as other from documents
    union
    select reached.doc_id, links.other from reached join links on links.doc_id = reached.other
)
select doc_id, n_shingles, min(other) as component_id, min(other) = doc_id as kept
from sizes join reached using (doc_id)
group by doc_id, n_shingles
"""
