SELECT origin, carrier, delayavg FROM snapshot_means WHERE kind = 'group2_1' AND age = 1
