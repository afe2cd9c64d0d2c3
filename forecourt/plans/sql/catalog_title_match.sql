${title_matches}
