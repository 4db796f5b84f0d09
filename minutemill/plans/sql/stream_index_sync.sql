-- with: live
SELECT sha1(concat(measurement, ',pssc=' || pssc, ',crc=' || crc, ',phn=', phn, ',shn=', shn,
                   epoch_ms(window_start))) AS stable_id,
       seq, measurement, window_start, value_long, value_double
FROM live
