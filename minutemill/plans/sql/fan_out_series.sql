-- with: samples
SELECT seq, measurement,
       concat(measurement, ',pssc=' || pssc, ',crc=' || crc, ',phn=', phn, ',shn=', shn) AS series,
       event_time, amount
FROM samples
