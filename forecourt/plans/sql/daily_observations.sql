WITH ${observations}
FROM observations
