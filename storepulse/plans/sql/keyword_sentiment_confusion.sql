WITH kinds AS (SELECT unnest(['positive', 'neutral', 'negative']) AS kind, unnest([1, 0, -1]) AS lead),
judged AS (SELECT sentiment, sign(positive_hits - negative_hits) AS lead
    FROM log JOIN sentiment_labels USING (line_no)),
cells AS (
    SELECT l.kind AS labelled, p.kind AS predicted, count(sentiment) AS reviews
    FROM kinds l CROSS JOIN kinds p LEFT JOIN judged ON sentiment = l.kind AND judged.lead = p.lead
    GROUP BY ALL
)
SELECT *, reviews / nullif(sum(reviews) OVER (PARTITION BY labelled), 0) AS share_of_labelled,
    reviews / nullif(sum(reviews) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells
