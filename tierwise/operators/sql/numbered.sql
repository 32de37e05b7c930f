-- The profiles that have a realm, numbered so that repeated rows stay apart.
SELECT row_number() OVER () AS row_no, * FROM ${input} WHERE realm_code IS NOT NULL
