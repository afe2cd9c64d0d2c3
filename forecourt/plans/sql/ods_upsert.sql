WITH ${merged}
FROM merged
