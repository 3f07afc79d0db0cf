SELECT group_name, list_filter(list_transform(string_split(coalesce(filter_words, ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS filter_list, list_filter(list_transform(string_split(coalesce(exclude_words, ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS exclude_list FROM crawl_groups
