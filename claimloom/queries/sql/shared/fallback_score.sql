1 / (1 + exp(-(0.6 * x[1] + 0.15 * x[4] + 0.08 * x[7] + 0.3 * x[3] - 1.2)))
