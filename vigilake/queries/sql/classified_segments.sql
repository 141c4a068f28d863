-- Every narrative segment with the labels that its cue phrases give it.
WITH cues AS (
    SELECT DISTINCT *, list_position(
        CASE taxonomy
            WHEN 'failure_mode' THEN [
                'Device Malfunction', 'Use Error', 'Material or Component Failure',
                'Software or Connectivity', 'Packaging or Sterility', 'Patient Injury',
                'No Clear Failure'
            ]
            WHEN 'severity_bucket' THEN ['Death', 'Serious Injury', 'Malfunction Only', 'Unclear']
        END,
        label_name
    ) AS precedence
    FROM label_cues
),
scores AS (
    SELECT narrative_text, taxonomy, label_name, precedence, sum(weight) AS score
    FROM (SELECT DISTINCT narrative_text, lower(narrative_text) AS lowered FROM event_narrative)
    JOIN cues ON contains(lowered, lower(cue))
    WHERE precedence > 0 AND label_name IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT
        narrative_text,
        first(label_name ORDER BY score DESC, precedence)
            FILTER (taxonomy = 'failure_mode') AS best_mode,
        first(label_name ORDER BY score DESC, precedence)
            FILTER (taxonomy = 'severity_bucket') AS best_severity
    FROM scores
    WHERE score > 0
    GROUP BY narrative_text
)
SELECT
    segment.*,
    coalesce(best_mode, 'No Clear Failure') AS failure_mode,
    coalesce(best_severity, 'Unclear') AS severity_bucket
FROM event_narrative AS segment
LEFT JOIN winners USING (narrative_text)
