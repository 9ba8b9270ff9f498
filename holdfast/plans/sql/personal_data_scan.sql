-- Per delivery, the share of comments with an e-mail address, a phone number, a name or a link.
WITH comments AS (
    SELECT source, CASE WHEN txt IS NULL THEN 0
        ELSE copies END AS copies, unnest(['email', 'phone', 'name', 'url']) AS kind,
        unnest([
            regexp_matches(txt, '[\pL\pN_.\-]+@[\pL\pN_.\-]+\.[\pL\pN_]{2,}'),
            regexp_matches(txt, '(?:\+33|0)[\s\pZ]?[1-9](?:[\s\pZ.\-]?\p{Nd}{2}){4}'),
            regexp_matches(txt, '(^|[^\pL\pN_])(?:M\.|Mme|Monsieur|Madame)[\s\pZ]+[A-ZÀ-Ý][a-zà-ÿ]+'),
            regexp_matches(txt, 'https?://[^\s\pZ]+')
        ]) AS found
    FROM cells WHERE column_name = 'commentaire_csm'
)
SELECT source, kind, sum(copies)::BIGINT AS comments, coalesce(sum(copies) FILTER (found), 0)::BIGINT AS matches,
    matches / nullif(sum(copies), 0) AS share
FROM comments GROUP BY source, kind
