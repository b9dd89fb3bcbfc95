-- The five category series of every book, in the published years.
SELECT * EXCLUDE (is_published) FROM all_national_figures WHERE is_published
