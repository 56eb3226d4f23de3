SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM segments
