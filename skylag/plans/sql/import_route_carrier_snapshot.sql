SELECT origin, dest, carrier, delayavg FROM snapshot_means WHERE kind = 'group2_3' AND age = 1
