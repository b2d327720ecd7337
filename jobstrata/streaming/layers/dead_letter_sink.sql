SELECT raw, error FROM {{serve_dead_letters}}
