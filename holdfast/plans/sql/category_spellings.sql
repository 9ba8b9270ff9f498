-- The export's vocabulary: every spelling of a category, its label, and how fragmented the category is.
SELECT column_name AS variable, spelling, label, row_count, spellings FROM spelling_counts WHERE source = 'export'
