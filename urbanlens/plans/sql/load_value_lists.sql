SELECT DISTINCT list_name, entry FROM value_lists WHERE entry <> ''
