FROM (VALUES ('life', NULL), ('d56', 56), ('d28', 28), ('d14', 14), ('d7', 7)) t(window_name, days)
