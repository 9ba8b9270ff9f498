-- Each account's comment with its personal data masked, and an excerpt that is safe to show.
WITH passes AS (
    SELECT client_id, commentaire_csm AS original,
        regexp_replace(original, '[\pL\pN_.\-]+@[\pL\pN_.\-]+\.[\pL\pN_]{2,}', '[masqué]', 'g') AS no_email,
        regexp_replace(no_email, '(?:\+33|0)[\s\pZ]?[1-9](?:[\s\pZ.\-]?\p{Nd}{2}){4}', '[masqué]', 'g') AS no_phone,
        regexp_replace(no_phone, '(^|[^\pL\pN_])(?:M\.|Mme|Monsieur|Madame)[\s\pZ]+[A-ZÀ-Ý][a-zà-ÿ]+', '\1[masqué]',
            'g')
            AS no_name
    FROM silver_accounts WHERE commentaire_csm IS NOT NULL
)
SELECT client_id, regexp_replace(no_name, 'https?://[^\s\pZ]+', '[masqué]', 'g') AS redacted,
    len(split(no_name, '[masqué]')) - len(split(original, '[masqué]'))
        + len(regexp_extract_all(no_name, 'https?://[^\s\pZ]+'))
        AS masks,
    left(redacted, 60) || CASE WHEN length(redacted) > 60 THEN '…' ELSE '' END AS excerpt
FROM passes
