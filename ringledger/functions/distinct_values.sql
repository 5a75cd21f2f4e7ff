list_sort(list(DISTINCT $1) FILTER ($1 IS NOT NULL))
