epoch_us(:argument) < epoch_us(TIMESTAMP '2025-01-01')
