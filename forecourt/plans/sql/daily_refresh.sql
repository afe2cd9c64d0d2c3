WITH ${offer_records},
${cleaned}
${mart}
