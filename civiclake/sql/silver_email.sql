WITH w AS (
  SELECT DISTINCT event_id, subject, string_split(trim(regexp_replace(strip_accents(lower(coalesce(subject, '') || ' ' || coalesce(body, ''))), '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS words
  FROM bronze_email
), h AS (
  SELECT event_id, subject, [len(list_filter(words, lambda w: list_contains(['solicito', 'solicitud', 'requiero', 'informacion', 'certificacion'], w))),
    len(list_filter(words, lambda w: list_contains(['queja', 'maltrato', 'funcionario', 'irrespeto'], w))),
    len(list_filter(words, lambda w: list_contains(['reclamo', 'incumplimiento', 'cobro', 'factura', 'error'], w))),
    len(list_filter(words, lambda w: list_contains(['sugiero', 'propuesta', 'mejorar', 'idea'], w)))] AS types,
    [len(list_filter(words, lambda w: list_contains(['urgente', 'riesgo', 'fraude', 'tutela'], w))),
    len(list_filter(words, lambda w: list_contains(['pronto', 'reitero', 'molestia'], w))), len(list_filter(words, lambda w: list_contains(['informativo', 'sugerencia'], w)))] AS priorities
  FROM w
)
SELECT event_id, subject, ['P', 'Q', 'R', 'S'][list_position(types, list_max(types))] AS pqrs_type,
       CASE WHEN list_max(priorities) = 0 THEN 0.5 ELSE [1.0, 0.5, 0.0][list_position(priorities, list_max(priorities))] END AS priority_score
FROM h
