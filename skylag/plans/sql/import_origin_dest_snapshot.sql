SELECT origin, dest, delayavg FROM snapshot_means WHERE kind = 'group2_2' AND age = 1
